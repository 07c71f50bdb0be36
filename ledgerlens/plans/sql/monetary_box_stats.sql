WITH q AS (
  SELECT Segment, quantile_cont(CAST(Monetary AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(Monetary AS DOUBLE), 0.5) AS median,
         quantile_cont(CAST(Monetary AS DOUBLE), 0.75) AS q3
  FROM segments GROUP BY Segment),
w AS (
  SELECT q.Segment, min(CAST(s.Monetary AS DOUBLE)) FILTER (WHERE CAST(s.Monetary AS DOUBLE) >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
         max(CAST(s.Monetary AS DOUBLE)) FILTER (WHERE CAST(s.Monetary AS DOUBLE) <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM segments s JOIN q USING (Segment) GROUP BY q.Segment),
o AS (
  SELECT s.Segment, count(*) FILTER (WHERE CAST(s.Monetary AS DOUBLE) < w.whisker_low OR CAST(s.Monetary AS DOUBLE) > w.whisker_high) AS outliers
  FROM segments s JOIN w USING (Segment) GROUP BY s.Segment)
SELECT q.Segment, CAST(row_number() OVER (ORDER BY q.median, q.Segment COLLATE "C") AS INTEGER) AS rank_by_median,
       q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, w.whisker_low, w.whisker_high, o.outliers,
       (SELECT quantile_cont(CAST(Monetary AS DOUBLE), 0.95) FROM segments) AS cap
FROM q JOIN w USING (Segment) JOIN o USING (Segment)
