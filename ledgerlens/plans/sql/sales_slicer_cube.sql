WITH sold AS (
  SELECT tx.*, strftime(InvoiceDate, '%Y-%m') AS YearMonth, Segment FROM tx LEFT JOIN segments USING (CustomerID))
SELECT concat_ws(',', CASE WHEN grouping(YearMonth) = 0 THEN 'YearMonth' END,
                 CASE WHEN grouping(Country) = 0 THEN 'Country' END,
                 CASE WHEN grouping(Segment) = 0 THEN 'Segment' END) AS Sliced_By,
       YearMonth, Country, Segment, CAST(sum(TotalPrice) AS DECIMAL(18,2)) AS Revenue,
       count(DISTINCT InvoiceNo) AS OrderCount, count(DISTINCT CustomerID) AS CustomerCount,
       CAST(sum(TotalPrice) AS DOUBLE) / nullif(count(DISTINCT InvoiceNo), 0) AS AvgOrderValue
FROM sold GROUP BY CUBE (YearMonth, Country, Segment)
