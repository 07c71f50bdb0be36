WITH m AS (SELECT median(CAST(Recency AS DOUBLE)) AS mr, median(CAST(Frequency AS DOUBLE)) AS mf FROM segments),
g AS (SELECT s.* FROM segments s, m WHERE s.Recency > m.mr AND s.Frequency < m.mf)
SELECT count(*) AS group_size,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE Recency > (SELECT mr FROM m)) / count(*) END AS churn_rate_pct
FROM g
