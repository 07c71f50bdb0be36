SELECT dayname(InvoiceDate) AS Day_Of_Week, CAST(dayofweek(InvoiceDate) + 1 AS INTEGER) AS Day_Index,
       CAST(sum(TotalPrice) AS DECIMAL(18,2)) AS Total_Revenue
FROM tx WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
