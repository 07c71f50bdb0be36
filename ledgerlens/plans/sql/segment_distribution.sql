SELECT Segment, count(*) AS Customer_Count,
       CAST((2 * count(*) * 10000 + (SELECT count(*) FROM segments)) // (2 * (SELECT count(*) FROM segments)) AS DECIMAL(38,0)) / 100 AS Percentage
FROM segments GROUP BY Segment
