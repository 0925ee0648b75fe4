-- Per known season: matches, goals, goals per match over every match.
SELECT season, count(*) AS total_matches, CAST(sum(fulltime_home + fulltime_away) AS BIGINT) AS total_goals,
       CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (sum(fulltime_home + fulltime_away)) IS NULL THEN NULL ELSE sign(sum(fulltime_home + fulltime_away)) * CAST((200 * abs(sum(fulltime_home + fulltime_away)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS avg_goals_per_match
FROM match_results
WHERE season IS NOT NULL
GROUP BY season
ORDER BY season DESC
