SELECT 'transactions' AS table_name, count(*) AS rows FROM tx
UNION ALL SELECT 'rfm_values', count(*) FROM customers
UNION ALL SELECT 'rfm_scores', count(*) FROM scores
UNION ALL SELECT 'customer_segments', count(*) FROM segments
