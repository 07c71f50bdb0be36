-- Reference definitions of the core tables in plain SQL (DuckDB dialect),
-- used by the tests to check the Spark jobs: cleaned lines (tx), customer
-- RFM values (customers), quintile scores (scores) and segments (segments).
-- Reads the raw table invoice_lines.
parsed AS (
  SELECT InvoiceNo, StockCode, Description, Quantity,
         CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                THEN strptime(InvoiceDate, '%m/%d/%Y %H:%M')
              WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS InvoiceDate,
         UnitPrice,
         CAST(CAST(trim(CustomerID) AS DECIMAL(38,6)) AS BIGINT) AS CustomerID,
         Country, loaded_at
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL
    AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
    AND Quantity > 0 AND UnitPrice > 0
),
tx AS (
  SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CustomerID, Country,
         CAST(round(CAST(Quantity AS DECIMAL(38,4)) * UnitPrice, 2) AS DECIMAL(18,2)) AS TotalPrice
  FROM parsed WHERE CustomerID IS NOT NULL
),
per_customer AS (
  SELECT CustomerID, max(InvoiceDate) AS last_ts, count(DISTINCT InvoiceNo) AS Frequency,
         sum(TotalPrice) AS spend
  FROM tx GROUP BY CustomerID
),
customers AS (
  SELECT CustomerID,
         CAST((SELECT max(CAST(last_ts AS DATE)) FROM per_customer) + 1 - CAST(last_ts AS DATE) AS INTEGER) AS Recency,
         CAST(Frequency AS BIGINT) AS Frequency,
         CAST(spend AS DECIMAL(18,2)) AS Monetary,
         CAST(last_ts AS DATE) AS LastPurchaseDate
  FROM per_customer WHERE spend > 0
),
edges AS (
  SELECT count(*) AS n,
         len(list_distinct(quantile_cont(CAST(Recency AS DOUBLE), [0, 0.2, 0.4, 0.6, 0.8, 1]))) = 6 AS r_ok,
         len(list_distinct(quantile_cont(CAST(Frequency AS DOUBLE), [0, 0.2, 0.4, 0.6, 0.8, 1]))) = 6 AS f_ok,
         len(list_distinct(quantile_cont(CAST(Monetary AS DOUBLE), [0, 0.2, 0.4, 0.6, 0.8, 1]))) = 6 AS m_ok
  FROM customers
),
ranked AS (
  SELECT c.*, e.n,
         CASE WHEN e.r_ok THEN rank() OVER (ORDER BY Recency) ELSE row_number() OVER (ORDER BY Recency, CustomerID) END AS r_pos,
         CASE WHEN e.f_ok THEN rank() OVER (ORDER BY Frequency) ELSE row_number() OVER (ORDER BY Frequency, CustomerID) END AS f_pos,
         CASE WHEN e.m_ok THEN rank() OVER (ORDER BY Monetary) ELSE row_number() OVER (ORDER BY Monetary, CustomerID) END AS m_pos
  FROM customers c CROSS JOIN edges e
),
bucketed AS (
  SELECT CustomerID, Recency, Frequency, Monetary, LastPurchaseDate,
         CAST(6 - CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (r_pos - 1) / (n - 1)) AS INTEGER)) END AS INTEGER) AS R_Score,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (f_pos - 1) / (n - 1)) AS INTEGER)) END AS INTEGER) AS F_Score,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (m_pos - 1) / (n - 1)) AS INTEGER)) END AS INTEGER) AS M_Score
  FROM ranked
),
scores AS (
  SELECT *, CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Score,
         CAST(R_Score + F_Score + M_Score AS INTEGER) AS RFM_Total
  FROM bucketed
),
segments AS (
  SELECT *,
    CASE WHEN R_Score = 1 AND F_Score = 1 AND M_Score = 1 THEN 'Lost'
         WHEN R_Score <= 2 AND F_Score >= 4 AND M_Score >= 4 THEN 'Can''t Lose Them'
         WHEN R_Score >= 4 AND F_Score >= 4 AND M_Score >= 4 THEN 'Champions'
         WHEN R_Score >= 4 AND F_Score = 1 AND M_Score = 1 THEN 'Recent Customers'
         WHEN R_Score >= 3 AND F_Score >= 3 AND M_Score >= 3 THEN 'Loyal Customers'
         WHEN R_Score >= 3 AND F_Score <= 2 AND M_Score <= 2 THEN 'Promising'
         WHEN R_Score >= 3 THEN 'Potential Loyalists'
         WHEN R_Score BETWEEN 2 AND 3 AND F_Score BETWEEN 2 AND 3 AND M_Score BETWEEN 2 AND 3 THEN 'Need Attention'
         WHEN R_Score BETWEEN 2 AND 3 AND F_Score <= 2 AND M_Score <= 2 THEN 'About to Sleep'
         WHEN R_Score <= 2 AND F_Score >= 3 AND M_Score >= 3 THEN 'At Risk'
         WHEN R_Score <= 2 AND F_Score <= 2 AND M_Score <= 2 THEN 'Hibernating'
         ELSE 'Other' END AS Segment
  FROM scores
)
