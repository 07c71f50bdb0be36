WITH d AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_order, Weekday)),
r AS (SELECT isodow(InvoiceDate) AS day_order, sum(TotalPrice) AS rev FROM tx WHERE InvoiceDate IS NOT NULL GROUP BY 1)
SELECT CAST(d.day_order AS INTEGER) AS day_order, d.Weekday, CAST(coalesce(r.rev, 0) AS DECIMAL(18,2)) AS Revenue
FROM d LEFT JOIN r USING (day_order)
