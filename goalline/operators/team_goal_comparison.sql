-- Per team name: goals scored and conceded in the events.
WITH c AS (
  SELECT CASE WHEN is_home THEN home_team ELSE away_team END AS team, 1 AS s, 0 AS c FROM goal_archive WHERE is_home IS NOT NULL
  UNION ALL
  SELECT CASE WHEN is_home THEN away_team ELSE home_team END, 0, 1 FROM goal_archive WHERE is_home IS NOT NULL
)
SELECT team, CAST(sum(s) AS BIGINT) AS goals_scored, CAST(sum(c) AS BIGINT) AS goals_conceded,
       CAST(sum(s) - sum(c) AS BIGINT) AS goal_difference
FROM c WHERE team IS NOT NULL GROUP BY team
