SELECT CustomerID, CAST(sum(TotalPrice) AS DECIMAL(18,2)) AS Total_Spend, count(DISTINCT InvoiceNo) AS Order_Count
FROM tx GROUP BY CustomerID ORDER BY Total_Spend DESC, CustomerID LIMIT 20
