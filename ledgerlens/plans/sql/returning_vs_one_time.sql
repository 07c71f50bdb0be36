WITH c AS (SELECT CustomerID, count(DISTINCT InvoiceNo) AS n FROM tx GROUP BY CustomerID),
t AS (SELECT CASE WHEN n = 1 THEN 'One-Time' ELSE 'Returning' END AS Customer_Type FROM c)
SELECT Customer_Type, count(*) AS Customer_Count,
       CAST((2 * count(*) * 10000 + (SELECT count(*) FROM c)) // (2 * (SELECT count(*) FROM c)) AS DECIMAL(38,0)) / 100 AS Percentage
FROM t GROUP BY 1
