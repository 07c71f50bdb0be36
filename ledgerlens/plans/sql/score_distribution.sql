WITH g AS (SELECT m.metric, s.score FROM (VALUES ('R_Score'), ('F_Score'), ('M_Score')) m(metric), range(1, 6) s(score)),
l AS (SELECT 'R_Score' AS metric, R_Score AS score FROM segments UNION ALL
      SELECT 'F_Score', F_Score FROM segments UNION ALL SELECT 'M_Score', M_Score FROM segments)
SELECT g.metric, CAST(g.score AS INTEGER) AS score, count(l.score) AS Customer_Count
FROM g LEFT JOIN l ON g.metric = l.metric AND g.score = l.score GROUP BY 1, 2
