-- Match ids on two or more rows: copies and distinct versions.
WITH v AS (SELECT *, count(*) AS c FROM match_results GROUP BY ALL)
SELECT match_id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions
FROM v GROUP BY match_id HAVING sum(c) >= 2
