WITH back AS (
  SELECT DISTINCT InvoiceNo, StockCode, Description, -Quantity AS Units, UnitPrice, Country,
         CAST(CAST(trim(CustomerID) AS DECIMAL(38,6)) AS BIGINT) AS CustomerID,
         coalesce(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M'), try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')) AS InvoiceDate
  FROM invoice_lines
  WHERE starts_with(InvoiceNo, 'C') AND CustomerID IS NOT NULL AND Quantity < 0 AND UnitPrice > 0),
every_line AS (
  SELECT true AS returned, InvoiceNo, StockCode, InvoiceDate, Units,
         round(CAST(Units AS DECIMAL(38,4)) * UnitPrice, 2) AS amount FROM back
  UNION ALL SELECT false, InvoiceNo, StockCode, InvoiceDate, Quantity, 0 FROM tx),
placed AS (
  SELECT *, (SELECT max_by(struct_pack(c := c.Category), struct_pack(d := c.valid_from, e := c.entry_id))
             FROM product_categories c
             WHERE lower(c.StockCode) = lower(l.StockCode) AND c.valid_from <= CAST(l.InvoiceDate AS DATE)).c AS Category,
         (SELECT max_by(struct_pack(r := n.Reason), struct_pack(t := n.noted_at, i := n.note_id))
          FROM return_notes n WHERE n.InvoiceNo = l.InvoiceNo).r AS Reason
  FROM every_line l),
sold AS (SELECT Category, sum(Units) AS units FROM placed WHERE NOT returned GROUP BY Category)
SELECT p.Category, p.Reason, CAST(sum(p.Units) AS BIGINT) AS Returned_Units,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS Returned_Value, count(DISTINCT p.InvoiceNo) AS Return_Count,
       CAST(sum(p.Units) AS DOUBLE) / any_value(s.units) AS Return_Rate
FROM placed p LEFT JOIN sold s ON p.Category IS NOT DISTINCT FROM s.Category
WHERE p.returned GROUP BY p.Category, p.Reason
