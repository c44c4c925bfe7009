SELECT source, count(*) AS rows FROM stacked GROUP BY source
