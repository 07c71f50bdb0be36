WITH c AS (SELECT Segment, count(*) AS Customer_Count, count(*) / (SELECT count(*) FROM segments) AS share FROM segments GROUP BY Segment)
SELECT CAST(row_number() OVER (ORDER BY Customer_Count DESC, Segment COLLATE "C") AS INTEGER) AS position, Segment, Customer_Count, share,
       coalesce(sum(share) OVER (ORDER BY Customer_Count DESC, Segment COLLATE "C" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start,
       share > 0.05 AS labelled
FROM c
