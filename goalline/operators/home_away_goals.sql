-- Per known season and side: mean, sample std dev, most and fewest goals.
WITH s AS (
  SELECT season, 'Home' AS team_side, fulltime_home AS goals FROM match_results WHERE season IS NOT NULL
  UNION ALL
  SELECT season, 'Away', fulltime_away FROM match_results WHERE season IS NOT NULL
)
SELECT season, team_side, CASE WHEN (count(goals)) IS NULL OR (count(goals)) = 0 OR (sum(goals)) IS NULL THEN NULL ELSE sign(sum(goals)) * CAST((200 * abs(sum(goals)) + (count(goals))) // (2 * (count(goals))) AS DOUBLE) / 100 END AS avg_goals,
       round(stddev_samp(goals), 2) AS stddev_goals, max(goals) AS max_goals, min(goals) AS min_goals
FROM s GROUP BY season, team_side
ORDER BY season DESC, team_side
