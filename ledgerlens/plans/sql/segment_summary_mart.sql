SELECT Segment, count(*) AS CustomerCount, CAST(sum(Monetary) AS DECIMAL(18,2)) AS TotalRevenue,
       avg(CAST(Recency AS DOUBLE)) AS AvgRecency, avg(CAST(Frequency AS DOUBLE)) AS AvgFrequency,
       CAST(avg(Monetary) AS DOUBLE) AS AvgMonetary,
       count(*) / (SELECT count(*) FROM segments) AS Percentage
FROM segments GROUP BY Segment
