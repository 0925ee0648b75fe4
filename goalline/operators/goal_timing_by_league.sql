-- Goals per 15-minute slice of the match per league, with their share.
WITH c AS (
  SELECT league,
         CAST(CASE WHEN minute > 90 THEN 91 ELSE floor((minute - 1) / 15) * 15 + 1 END AS INTEGER) AS minute_from,
         CAST(CASE WHEN minute > 90 THEN NULL ELSE floor((minute - 1) / 15) * 15 + 15 END AS INTEGER) AS minute_to,
         count(*) AS goals
  FROM goal_archive WHERE minute IS NOT NULL GROUP BY ALL
)
SELECT *, goals / sum(goals) OVER (PARTITION BY league) AS share FROM c
