-- Stream partition keys carrying at least one percent of all records.
SELECT partition_key, count(*) AS records, count(*) / (SELECT count(*) FROM goal_records) AS share
FROM goal_records GROUP BY partition_key HAVING count(*) / (SELECT count(*) FROM goal_records) >= 0.01
