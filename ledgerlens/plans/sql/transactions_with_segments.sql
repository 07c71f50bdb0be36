SELECT tx.*, s.Segment FROM tx LEFT JOIN segments s USING (CustomerID)
