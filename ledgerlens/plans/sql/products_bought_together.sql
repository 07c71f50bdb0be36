WITH held AS (SELECT DISTINCT InvoiceNo, StockCode FROM tx WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL),
n AS (SELECT count(DISTINCT InvoiceNo) AS orders FROM held),
single AS (SELECT StockCode, count(*) AS c FROM held GROUP BY StockCode),
pair AS (SELECT a.StockCode AS A, b.StockCode AS B, count(*) AS c
         FROM held a JOIN held b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY 1, 2)
SELECT A AS Product_A, B AS Product_B, pair.c AS Order_Count, pair.c / orders AS Support,
       pair.c / x.c AS Confidence_A_To_B, pair.c / y.c AS Confidence_B_To_A, (pair.c / x.c) / (y.c / orders) AS Lift
FROM pair JOIN single x ON x.StockCode = A JOIN single y ON y.StockCode = B, n
WHERE 100 * pair.c >= orders
