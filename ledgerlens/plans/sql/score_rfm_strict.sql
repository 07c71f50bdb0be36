WITH strict_ranked AS (
  SELECT c.*, e.n,
         CASE WHEN e.r_ok THEN rank() OVER (ORDER BY Recency) ELSE row_number() OVER (ORDER BY Recency DESC, CustomerID) END AS r_pos,
         CASE WHEN e.f_ok THEN rank() OVER (ORDER BY Frequency) ELSE row_number() OVER (ORDER BY Frequency, CustomerID) END AS f_pos,
         CASE WHEN e.m_ok THEN rank() OVER (ORDER BY Monetary) ELSE row_number() OVER (ORDER BY Monetary, CustomerID) END AS m_pos
  FROM customers c CROSS JOIN edges e),
b AS (
  SELECT CustomerID, Recency, Frequency, Monetary, LastPurchaseDate,
         CAST(6 - CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (r_pos - 1) / (n - 1)) AS INTEGER)) END AS INTEGER) AS R_Score,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (f_pos - 1) / (n - 1)) AS INTEGER)) END AS INTEGER) AS F_Score,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (m_pos - 1) / (n - 1)) AS INTEGER)) END AS INTEGER) AS M_Score
  FROM strict_ranked)
SELECT *, CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Score,
       CAST(R_Score + F_Score + M_Score AS INTEGER) AS RFM_Total
FROM b
