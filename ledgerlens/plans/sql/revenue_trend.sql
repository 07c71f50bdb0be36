SELECT CustomerID, CAST(date_trunc('week', InvoiceDate) AS DATE) AS period_start,
       CAST(sum(TotalPrice) AS DECIMAL(18,2)) AS Revenue, count(*) AS Lines
FROM tx WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
