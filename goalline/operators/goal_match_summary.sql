-- Per match key: goals by side, total, first and last minute.
SELECT match_key, count(*) FILTER (WHERE is_home) AS home_goals, count(*) FILTER (WHERE NOT is_home) AS away_goals,
       count(*) AS total_goals, min(minute) AS first_minute, max(minute) AS last_minute
FROM goal_archive GROUP BY match_key
