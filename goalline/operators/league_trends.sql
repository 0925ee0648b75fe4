-- Goals, matches and goals per match by league and month.
SELECT league, CAST(date_trunc('month', event_ts) AS DATE) AS month, count(*) AS goals,
       count(DISTINCT match_key) AS matches, count(*) / count(DISTINCT match_key) AS goals_per_match
FROM goal_archive GROUP BY ALL
