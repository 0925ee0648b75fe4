-- Goal counts per one-minute bucket.
SELECT CAST(floor((minute - 1) / 1) AS INTEGER) AS bucket, CAST(floor((minute - 1) / 1) * 1 + 1 AS INTEGER) AS minute_from,
       CAST((floor((minute - 1) / 1) + 1) * 1 AS INTEGER) AS minute_to, count(*) AS goals
FROM goal_archive GROUP BY ALL
