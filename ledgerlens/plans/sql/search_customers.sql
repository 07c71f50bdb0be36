SELECT CAST(row_number() OVER (ORDER BY Monetary DESC NULLS LAST, CustomerID) AS INTEGER) AS position,
       CustomerID, Segment, R_Score, F_Score, M_Score, Recency, Frequency, Monetary
FROM segments ORDER BY Monetary DESC NULLS LAST, CustomerID LIMIT 100
