SELECT StockCode, max(Description) AS Description, CAST(sum(Quantity) AS BIGINT) AS Total_Quantity_Sold,
       CAST(sum(TotalPrice) AS DECIMAL(18,2)) AS Total_Revenue
FROM tx GROUP BY StockCode ORDER BY Total_Quantity_Sold DESC, StockCode LIMIT 20
