SELECT CAST(row_number() OVER (ORDER BY avg(CAST(Monetary AS DOUBLE)) DESC, coalesce(Segment, 'Other')) AS INTEGER) AS position,
       coalesce(Segment, 'Other') AS Segment, avg(CAST(Monetary AS DOUBLE)) AS avg_monetary
FROM segments GROUP BY 2
