-- Per season over all competitions.
SELECT season, count(*) AS total_matches, avg(fulltime_home) AS avg_home_goals, avg(fulltime_away) AS avg_away_goals,
       CASE WHEN (count(fulltime_home + fulltime_away)) IS NULL OR (count(fulltime_home + fulltime_away)) = 0 OR (sum(fulltime_home + fulltime_away)) IS NULL THEN NULL ELSE sign(sum(fulltime_home + fulltime_away)) * CAST((200 * abs(sum(fulltime_home + fulltime_away)) + (count(fulltime_home + fulltime_away))) // (2 * (count(fulltime_home + fulltime_away))) AS DOUBLE) / 100 END AS avg_total_goals,
       CAST(sum(CASE WHEN fulltime_home > fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS home_wins,
       CAST(sum(CASE WHEN fulltime_home = fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS draws,
       CAST(sum(CASE WHEN fulltime_home < fulltime_away THEN 1 ELSE 0 END) AS BIGINT) AS away_wins
FROM match_results
GROUP BY season
ORDER BY season DESC NULLS LAST
