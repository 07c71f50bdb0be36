SELECT count(*) AS Total_Customers,
       CAST((2 * sum(Recency) * 100 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100 AS Avg_Recency,
       CAST((2 * sum(Frequency) * 100 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100 AS Avg_Frequency,
       CAST((2 * CAST(sum(Monetary) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100 AS Avg_Monetary
FROM customers
