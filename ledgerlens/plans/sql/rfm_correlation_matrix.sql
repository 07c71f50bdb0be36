WITH l AS (
  SELECT CustomerID, c.name, c.v FROM segments,
  LATERAL (VALUES ('R_Score', CAST(R_Score AS DOUBLE)), ('F_Score', CAST(F_Score AS DOUBLE)), ('M_Score', CAST(M_Score AS DOUBLE)),
                  ('RFM_Total', CAST(RFM_Total AS DOUBLE)), ('Recency', CAST(Recency AS DOUBLE)),
                  ('Frequency', CAST(Frequency AS DOUBLE)), ('Monetary', CAST(Monetary AS DOUBLE))) c(name, v))
SELECT a.name AS row_col, b.name AS col_col,
       CASE WHEN stddev_samp(a.v) * stddev_samp(b.v) > 0 THEN greatest(-1.0, least(1.0, covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)))) END AS corr
FROM l a JOIN l b USING (CustomerID) WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY 1, 2
