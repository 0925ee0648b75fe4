-- Basic away record; the goal mean divides by every match.
SELECT away_team_id, away_team, count(*) AS away_matches,
       CAST(sum(CASE WHEN fulltime_home < fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS away_wins,
       CAST(sum(CASE WHEN fulltime_home = fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS away_draws,
       CAST(sum(CASE WHEN fulltime_home > fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS away_losses,
       CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (sum(fulltime_away)) IS NULL THEN NULL ELSE sign(sum(fulltime_away)) * CAST((200 * abs(sum(fulltime_away)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS avg_away_goals,
       CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (100 * sum(CASE WHEN fulltime_home < fulltime_away THEN 1 ELSE 0 END)) IS NULL THEN NULL ELSE sign(100 * sum(CASE WHEN fulltime_home < fulltime_away THEN 1 ELSE 0 END)) * CAST((200 * abs(100 * sum(CASE WHEN fulltime_home < fulltime_away THEN 1 ELSE 0 END)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS away_win_percentage
FROM match_results
GROUP BY away_team_id, away_team
ORDER BY away_wins DESC
