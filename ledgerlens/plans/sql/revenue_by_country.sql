SELECT Country, CAST(sum(TotalPrice) AS DECIMAL(18,2)) AS Total_Revenue
FROM tx GROUP BY Country ORDER BY Total_Revenue DESC, Country ASC NULLS LAST LIMIT 15
