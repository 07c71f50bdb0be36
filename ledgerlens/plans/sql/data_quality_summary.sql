SELECT count(*) AS raw_rows, (SELECT count(*) FROM tx) AS clean_rows, count(*) - (SELECT count(*) FROM tx) AS removed_rows,
       count(*) FILTER (WHERE InvoiceNo IS NULL) AS null_InvoiceNo,
       count(*) FILTER (WHERE StockCode IS NULL) AS null_StockCode,
       count(*) FILTER (WHERE Description IS NULL) AS null_Description,
       count(*) FILTER (WHERE Quantity IS NULL) AS null_Quantity,
       count(*) FILTER (WHERE InvoiceDate IS NULL) AS null_InvoiceDate,
       count(*) FILTER (WHERE UnitPrice IS NULL) AS null_UnitPrice,
       count(*) FILTER (WHERE CustomerID IS NULL) AS null_CustomerID,
       count(*) FILTER (WHERE Country IS NULL) AS null_Country
FROM invoice_lines
