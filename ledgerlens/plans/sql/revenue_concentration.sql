WITH totals AS (SELECT count(*) AS n, sum(Monetary) AS total FROM customers),
placed AS (SELECT Monetary, row_number() OVER (ORDER BY Monetary DESC) AS place FROM customers),
tops AS (SELECT p, total, (n * p + 99) // 100 AS top FROM totals, range(1, 101) AS r(p) WHERE n > 0)
SELECT CAST(p AS INTEGER) AS Top_Percent, CAST(top AS BIGINT) AS Customer_Count,
       CAST(sum(Monetary) AS DECIMAL(18,2)) AS Revenue,
       CAST(sum(Monetary) AS DOUBLE) / CAST(total AS DOUBLE) AS Revenue_Share, min(Monetary) AS Lowest_Spend
FROM tops JOIN placed ON place <= top GROUP BY p, top, total
