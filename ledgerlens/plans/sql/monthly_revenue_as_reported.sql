WITH arrived AS (
  SELECT InvoiceNo, date_trunc('month', InvoiceDate) AS sold, date_trunc('month', min(loaded_at)) AS known,
         CAST(round(CAST(Quantity AS DECIMAL(38,4)) * UnitPrice, 2) AS DECIMAL(18,2)) AS total
  FROM parsed WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
  GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country),
months AS (SELECT unnest(generate_series(min(known), max(known), INTERVAL 1 MONTH)) AS report FROM arrived),
seen AS (SELECT sold, report, sum(total) AS revenue, count(DISTINCT InvoiceNo) AS orders
         FROM arrived JOIN months ON known <= report GROUP BY sold, report)
SELECT strftime(s.sold, '%Y-%m') AS Sales_Month, strftime(s.report, '%Y-%m') AS Report_Month,
       CAST(s.revenue AS DECIMAL(18,2)) AS Revenue, s.orders AS OrderCount,
       CAST(s.revenue - b.revenue AS DECIMAL(18,2)) AS Revenue_Change
FROM seen s LEFT JOIN seen b ON b.sold = s.sold AND b.report = s.report - INTERVAL 1 MONTH
