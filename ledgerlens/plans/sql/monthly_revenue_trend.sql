SELECT strftime(InvoiceDate, '%Y-%m') AS Year_Month, CAST(sum(TotalPrice) AS DECIMAL(18,2)) AS Monthly_Revenue
FROM tx WHERE InvoiceDate IS NOT NULL GROUP BY 1 ORDER BY 1
