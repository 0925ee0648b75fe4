-- Goals, matches with a goal and mean minute per league.
SELECT league, count(*) AS goals, count(DISTINCT match_key) AS matches_with_goal, avg(minute) AS avg_minute
FROM goal_archive GROUP BY league
