SELECT CAST(InvoiceDate AS DATE) AS Transaction_Date, count(DISTINCT InvoiceNo) AS Total_Orders
FROM tx WHERE InvoiceDate IS NOT NULL GROUP BY 1
