-- League table over all matches, from per-side aggregates.
WITH sides AS (
  SELECT home_team_id AS team_id, home_team AS team_name, 'H' AS side,
         fulltime_home AS gf, fulltime_away AS ga FROM match_results
  UNION ALL
  SELECT away_team_id, away_team, 'A', fulltime_away, fulltime_home FROM match_results
), per_side AS (
  SELECT team_id, team_name, side, count(*) AS n,
         sum(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS w, sum(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS d,
         sum(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS l, sum(gf) AS f, sum(ga) AS a
  FROM sides GROUP BY team_id, team_name, side
), t AS (
  SELECT team_id, team_name, sum(n) AS n, sum(w) AS w, sum(d) AS d, sum(l) AS l, sum(f) AS f, sum(a) AS a,
         sum(f) FILTER (WHERE f IS NOT NULL) AS s, count(f) AS k, count(*) AS p
  FROM per_side GROUP BY team_id, team_name
)
SELECT team_id, team_name, CAST(n AS BIGINT) AS total_matches, CAST(w AS BIGINT) AS total_wins,
       CAST(d AS BIGINT) AS total_draws, CAST(l AS BIGINT) AS total_losses,
       CAST(f AS BIGINT) AS total_goals_for, CAST(a AS BIGINT) AS total_goals_against,
       CAST(f - a AS BIGINT) AS goal_difference, CAST(3 * w + d AS BIGINT) AS total_points,
       CASE WHEN (n) IS NULL OR (n) = 0 OR (100 * w) IS NULL THEN NULL ELSE sign(100 * w) * CAST((200 * abs(100 * w) + (n)) // (2 * (n)) AS DOUBLE) / 100 END AS win_percentage,
       CASE WHEN (k * n) IS NULL OR (k * n) = 0 OR (s * p) IS NULL THEN NULL ELSE sign(s * p) * CAST((200 * abs(s * p) + (k * n)) // (2 * (k * n)) AS DOUBLE) / 100 END AS avg_goals_per_match
FROM t
ORDER BY total_points DESC, goal_difference DESC
