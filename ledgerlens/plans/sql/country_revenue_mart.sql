SELECT Country, CAST(sum(TotalPrice) AS DECIMAL(18,2)) AS Revenue, count(DISTINCT InvoiceNo) AS OrderCount,
       count(DISTINCT CustomerID) AS CustomerCount,
       CASE WHEN count(DISTINCT InvoiceNo) = 0 THEN NULL ELSE CAST(sum(TotalPrice) AS DOUBLE) / count(DISTINCT InvoiceNo) END AS AvgOrderValue
FROM tx WHERE Country IS NOT NULL GROUP BY Country
