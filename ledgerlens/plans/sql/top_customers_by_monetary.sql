SELECT CustomerID, Monetary, Segment FROM segments ORDER BY Monetary DESC, CustomerID LIMIT 15
