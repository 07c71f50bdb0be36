SELECT CAST(row_number() OVER (ORDER BY Segment COLLATE "C") AS INTEGER) AS position, Segment
FROM (SELECT DISTINCT Segment FROM segments WHERE Segment IS NOT NULL)
