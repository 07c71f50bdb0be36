WITH t AS (SELECT CAST(sum(Monetary) * 100 AS HUGEINT) AS all_cents FROM segments)
SELECT Segment, CAST(sum(Monetary) AS DECIMAL(18,2)) AS Total_Revenue,
       CAST((2 * CAST(sum(Monetary) * 100 AS HUGEINT) * 10000 + any_value(t.all_cents)) // (2 * any_value(t.all_cents)) AS DECIMAL(38,0)) / 100 AS Revenue_Percentage
FROM segments CROSS JOIN t GROUP BY Segment
