-- Basic home record; the goal mean divides by every match.
SELECT home_team_id, home_team, count(*) AS home_matches,
       CAST(sum(CASE WHEN fulltime_home > fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS home_wins,
       CAST(sum(CASE WHEN fulltime_home = fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS home_draws,
       CAST(sum(CASE WHEN fulltime_home < fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS home_losses,
       CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (sum(fulltime_home)) IS NULL THEN NULL ELSE sign(sum(fulltime_home)) * CAST((200 * abs(sum(fulltime_home)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS avg_home_goals,
       CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (100 * sum(CASE WHEN fulltime_home > fulltime_away THEN 1 ELSE 0 END)) IS NULL THEN NULL ELSE sign(100 * sum(CASE WHEN fulltime_home > fulltime_away THEN 1 ELSE 0 END)) * CAST((200 * abs(100 * sum(CASE WHEN fulltime_home > fulltime_away THEN 1 ELSE 0 END)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS home_win_percentage
FROM match_results
GROUP BY home_team_id, home_team
ORDER BY home_wins DESC
