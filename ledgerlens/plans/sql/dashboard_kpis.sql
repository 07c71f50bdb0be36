SELECT count(*) AS customers, CAST(coalesce(sum(coalesce(Monetary, 0)), 0) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN coalesce(sum(coalesce(Frequency, 0)), 0) = 0 THEN 0.0
            ELSE CAST(coalesce(sum(Monetary), 0) AS DOUBLE) / sum(coalesce(Frequency, 0)) END AS avg_order_value,
       CASE WHEN count(*) = 0 THEN 0 ELSE (2 * sum(coalesce(Recency, 0)) + count(*)) // (2 * count(*)) END AS avg_recency_days
FROM segments
