-- Rows and share of each target class.
SELECT target, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM policies GROUP BY target
