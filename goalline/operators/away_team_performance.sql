-- Per away team id and name: away record, goals, stored points, win rate.
SELECT away_team_id, away_team, count(*) AS away_matches,
       CAST(sum(CASE WHEN fulltime_home < fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS away_wins,
       CAST(sum(CASE WHEN fulltime_home = fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS away_draws,
       CAST(sum(CASE WHEN fulltime_home > fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS away_losses,
       CAST(sum(fulltime_away) AS BIGINT) AS total_goals_away,
       CAST(sum(fulltime_home) AS BIGINT) AS total_goals_conceded,
       CASE WHEN (count(fulltime_away)) IS NULL OR (count(fulltime_away)) = 0 OR (sum(fulltime_away)) IS NULL THEN NULL ELSE sign(sum(fulltime_away)) * CAST((200 * abs(sum(fulltime_away)) + (count(fulltime_away))) // (2 * (count(fulltime_away))) AS DOUBLE) / 100 END AS avg_goals_away,
       CASE WHEN (count(fulltime_home)) IS NULL OR (count(fulltime_home)) = 0 OR (sum(fulltime_home)) IS NULL THEN NULL ELSE sign(sum(fulltime_home)) * CAST((200 * abs(sum(fulltime_home)) + (count(fulltime_home))) // (2 * (count(fulltime_home))) AS DOUBLE) / 100 END AS avg_goals_conceded,
       CAST(sum(away_points) AS BIGINT) AS total_away_points,
       CASE WHEN (count(away_points)) IS NULL OR (count(away_points)) = 0 OR (sum(away_points)) IS NULL THEN NULL ELSE sign(sum(away_points)) * CAST((200 * abs(sum(away_points)) + (count(away_points))) // (2 * (count(away_points))) AS DOUBLE) / 100 END AS avg_points_per_match,
       CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (100 * sum(CASE WHEN fulltime_home < fulltime_away THEN 1 ELSE 0 END)) IS NULL THEN NULL ELSE sign(100 * sum(CASE WHEN fulltime_home < fulltime_away THEN 1 ELSE 0 END)) * CAST((200 * abs(100 * sum(CASE WHEN fulltime_home < fulltime_away THEN 1 ELSE 0 END)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS away_win_percentage
FROM match_results
GROUP BY away_team_id, away_team
ORDER BY total_away_points DESC NULLS LAST, away_wins DESC
