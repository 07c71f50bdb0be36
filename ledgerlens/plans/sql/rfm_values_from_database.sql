WITH pc AS (SELECT CustomerID, max(InvoiceDate) AS last_ts, count(DISTINCT InvoiceNo) AS Frequency, sum(TotalPrice) AS spend
            FROM loaded_transactions GROUP BY CustomerID)
SELECT CustomerID,
       CAST((SELECT max(CAST(InvoiceDate AS DATE)) FROM loaded_transactions) + 1 - CAST(last_ts AS DATE) AS INTEGER) AS Recency,
       CAST(Frequency AS BIGINT) AS Frequency, CAST(spend AS DECIMAL(18,2)) AS Monetary, CAST(last_ts AS DATE) AS LastPurchaseDate
FROM pc WHERE spend > 0 AND CustomerID IS NOT NULL
