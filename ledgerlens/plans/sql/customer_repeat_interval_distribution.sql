WITH times AS (SELECT DISTINCT CustomerID, InvoiceDate FROM tx WHERE InvoiceDate IS NOT NULL),
gaps AS (SELECT CustomerID, InvoiceDate, lag(InvoiceDate) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate) AS before
         FROM times),
bins AS (SELECT Segment, CAST(date_sub('day', before, InvoiceDate) AS INTEGER) AS days,
                count(*) AS n, count(DISTINCT CustomerID) AS customers
         FROM gaps JOIN segments USING (CustomerID) WHERE before IS NOT NULL GROUP BY ALL)
SELECT Segment, days AS Interval_Days, n AS Interval_Count, customers AS Customer_Count,
       CAST((20000 * sum(n) OVER (PARTITION BY Segment ORDER BY days) + sum(n) OVER (PARTITION BY Segment))
            // (2 * sum(n) OVER (PARTITION BY Segment)) / 100.0 AS DECIMAL(5,2)) AS Cumulative_Percentage
FROM bins
