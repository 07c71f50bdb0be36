WITH held AS (SELECT DISTINCT InvoiceNo, StockCode FROM tx WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL),
n AS (SELECT count(DISTINCT InvoiceNo) AS orders FROM held),
single AS (SELECT StockCode, count(*) AS c FROM held GROUP BY StockCode),
links AS (SELECT a.StockCode AS had, b.StockCode AS offered, count(*) AS c
          FROM held a JOIN held b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY 1, 2),
bought AS (SELECT DISTINCT CustomerID, StockCode FROM tx WHERE StockCode IS NOT NULL),
candidates AS (
  SELECT CustomerID, offered, links.c / single.c AS Confidence, had,
         row_number() OVER (PARTITION BY CustomerID, offered ORDER BY links.c / single.c DESC, had) AS choice
  FROM bought JOIN links ON bought.StockCode = had JOIN single ON single.StockCode = had, n
  WHERE 100 * links.c >= orders
    AND NOT EXISTS (SELECT 1 FROM bought own WHERE own.CustomerID = bought.CustomerID AND own.StockCode = offered)),
placed AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY Confidence DESC, offered) AS place
           FROM candidates WHERE choice = 1)
SELECT CustomerID, CAST(place AS INTEGER) AS Offer_Rank, offered AS StockCode, Confidence, had AS Because_Of
FROM placed WHERE place <= 5
