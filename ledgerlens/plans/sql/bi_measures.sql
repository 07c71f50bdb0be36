SELECT Segment, CAST(sum(Monetary) AS DECIMAL(18,2)) AS Total_Revenue, count(*) AS Total_Customers,
       CASE WHEN sum(Frequency) = 0 THEN NULL ELSE CAST(sum(Monetary) AS DOUBLE) / sum(Frequency) END AS Avg_Order_Value,
       avg(CAST(Recency AS DOUBLE)) AS Avg_Recency, avg(CAST(Frequency AS DOUBLE)) AS Avg_Frequency,
       count(*) FILTER (WHERE Segment = 'Champions') AS Champions_Count,
       count(*) FILTER (WHERE Segment = 'Champions') / count(*) AS Champions_Pct,
       count(*) FILTER (WHERE Segment = 'At Risk') AS At_Risk_Count,
       count(*) FILTER (WHERE Segment = 'At Risk') / count(*) AS At_Risk_Pct,
       CAST(sum(Monetary) AS DOUBLE) / count(*) AS Revenue_per_Customer
FROM segments GROUP BY Segment
