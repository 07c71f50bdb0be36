SELECT Country, CAST(sum(TotalPrice) AS DECIMAL(18,2)) AS Revenue
FROM tx WHERE Country IS NOT NULL AND Country <> 'United Kingdom'
GROUP BY Country ORDER BY Revenue DESC, Country LIMIT 10
