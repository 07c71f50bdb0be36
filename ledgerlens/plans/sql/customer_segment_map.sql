SELECT CustomerID, Segment FROM segments
