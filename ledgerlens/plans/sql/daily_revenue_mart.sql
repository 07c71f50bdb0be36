SELECT CAST(InvoiceDate AS DATE) AS Date, CAST(sum(TotalPrice) AS DECIMAL(18,2)) AS Revenue,
       count(DISTINCT InvoiceNo) AS OrderCount
FROM tx WHERE InvoiceDate IS NOT NULL GROUP BY 1
