SELECT CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(sum(TotalPrice) AS DECIMAL(18,2)) AS Revenue, count(DISTINCT InvoiceNo) AS OrderCount,
       count(DISTINCT CustomerID) AS CustomerCount, strftime(min(InvoiceDate), '%Y-%m') AS YearMonth
FROM tx WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
