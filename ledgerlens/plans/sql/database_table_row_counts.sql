WITH d AS (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, TotalPrice FROM loaded_transactions)
SELECT count(*) AS stored_rows, (SELECT count(*) FROM d) AS distinct_rows, count(*) - (SELECT count(*) FROM d) AS copy_rows,
       count(DISTINCT CustomerID) AS customers
FROM loaded_transactions
