-- Per competition and season: teams, rounded goal means and results.
SELECT competition_code, competition_name, season, count(*) AS match_count,
       count(DISTINCT home_team_id) AS unique_home_teams, count(DISTINCT away_team_id) AS unique_away_teams,
       CASE WHEN (count(fulltime_home)) IS NULL OR (count(fulltime_home)) = 0 OR (sum(fulltime_home)) IS NULL THEN NULL ELSE sign(sum(fulltime_home)) * CAST((200 * abs(sum(fulltime_home)) + (count(fulltime_home))) // (2 * (count(fulltime_home))) AS DOUBLE) / 100 END AS avg_home_goals,
       CASE WHEN (count(fulltime_away)) IS NULL OR (count(fulltime_away)) = 0 OR (sum(fulltime_away)) IS NULL THEN NULL ELSE sign(sum(fulltime_away)) * CAST((200 * abs(sum(fulltime_away)) + (count(fulltime_away))) // (2 * (count(fulltime_away))) AS DOUBLE) / 100 END AS avg_away_goals,
       CASE WHEN (count(fulltime_home + fulltime_away)) IS NULL OR (count(fulltime_home + fulltime_away)) = 0 OR (sum(fulltime_home + fulltime_away)) IS NULL THEN NULL ELSE sign(sum(fulltime_home + fulltime_away)) * CAST((200 * abs(sum(fulltime_home + fulltime_away)) + (count(fulltime_home + fulltime_away))) // (2 * (count(fulltime_home + fulltime_away))) AS DOUBLE) / 100 END AS avg_total_goals,
       CAST(sum(CASE WHEN fulltime_home > fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS home_wins,
       CAST(sum(CASE WHEN fulltime_home = fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS draws,
       CAST(sum(CASE WHEN fulltime_home < fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS away_wins
FROM match_results
GROUP BY competition_code, competition_name, season
ORDER BY competition_code DESC NULLS LAST, season DESC NULLS LAST
