SELECT CustomerID, Recency, Frequency, Monetary, Segment FROM segments
