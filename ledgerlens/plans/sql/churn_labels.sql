SELECT CustomerID, Recency, (SELECT median(CAST(Recency AS DOUBLE)) FROM segments) AS median_recency,
       CAST(CASE WHEN Recency > (SELECT median(CAST(Recency AS DOUBLE)) FROM segments) THEN 1 ELSE 0 END AS INTEGER) AS Churned
FROM segments
