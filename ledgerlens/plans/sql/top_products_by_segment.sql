WITH p AS (
  SELECT s.Segment, tx.StockCode, CAST(sum(tx.Quantity) AS BIGINT) AS Total_Quantity,
         CAST(sum(tx.TotalPrice) AS DECIMAL(18,2)) AS Total_Revenue, count(DISTINCT tx.CustomerID) AS Customers
  FROM tx JOIN segments s USING (CustomerID) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Segment ORDER BY Total_Quantity DESC, StockCode COLLATE "C") AS INTEGER) AS rank FROM p)
SELECT Segment, rank, StockCode, Total_Quantity, Total_Revenue, Customers FROM r WHERE rank <= 10
