WITH m AS (SELECT DISTINCT CustomerID, date_trunc('month', InvoiceDate) AS om FROM tx WHERE InvoiceDate IS NOT NULL),
f AS (SELECT CustomerID, min(om) AS cm FROM m GROUP BY CustomerID)
SELECT strftime(cm, '%Y-%m-01') AS Cohort_Month, strftime(om, '%Y-%m-01') AS Order_Month, count(*) AS Customer_Count
FROM m JOIN f USING (CustomerID) GROUP BY 1, 2
