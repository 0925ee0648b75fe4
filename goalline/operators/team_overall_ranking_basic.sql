-- League table over all matches without goals per match.
WITH sides AS (
  SELECT home_team_id AS team_id, home_team AS team_name, fulltime_home AS gf, fulltime_away AS ga FROM match_results
  UNION ALL
  SELECT away_team_id, away_team, fulltime_away, fulltime_home FROM match_results
), t AS (
  SELECT team_id, team_name, count(*) AS n,
         sum(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS w, sum(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS d,
         sum(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS l, sum(gf) AS f, sum(ga) AS a
  FROM sides GROUP BY team_id, team_name
)
SELECT team_id, team_name, CAST(n AS BIGINT) AS total_matches, CAST(w AS BIGINT) AS total_wins,
       CAST(d AS BIGINT) AS total_draws, CAST(l AS BIGINT) AS total_losses,
       CAST(f AS BIGINT) AS total_goals_for, CAST(a AS BIGINT) AS total_goals_against,
       CAST(f - a AS BIGINT) AS goal_difference, CAST(3 * w + d AS BIGINT) AS total_points,
       CASE WHEN (n) IS NULL OR (n) = 0 OR (100 * w) IS NULL THEN NULL ELSE sign(100 * w) * CAST((200 * abs(100 * w) + (n)) // (2 * (n)) AS DOUBLE) / 100 END AS win_percentage
FROM t
ORDER BY total_points DESC, goal_difference DESC
