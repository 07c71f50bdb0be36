WITH sold AS (
  SELECT *, strftime(InvoiceDate, '%Y-%m') AS YearMonth,
         (SELECT max_by(struct_pack(c := c.Category), struct_pack(d := c.valid_from, e := c.entry_id))
          FROM product_categories c
          WHERE lower(c.StockCode) = lower(tx.StockCode) AND c.valid_from <= CAST(tx.InvoiceDate AS DATE)).c AS Category
  FROM tx)
SELECT YearMonth, Category, CAST(sum(TotalPrice) AS DECIMAL(18,2)) AS Revenue, CAST(sum(Quantity) AS BIGINT) AS Units,
       count(DISTINCT InvoiceNo) AS OrderCount, count(DISTINCT CustomerID) AS CustomerCount
FROM sold GROUP BY ALL
