-- One row per goal, numbered within each side.
WITH s AS (
  SELECT match_id, date_utc, home_team AS team, true AS is_home, fulltime_home AS n, away_team AS opponent,
         status AS match_status FROM match_results WHERE fulltime_home > 0
  UNION ALL
  SELECT match_id, date_utc, away_team, false, fulltime_away, home_team, status FROM match_results WHERE fulltime_away > 0
)
SELECT match_id, date_utc, team, is_home, CAST(g.k AS INTEGER) AS goal_number, n AS total_goals_team, opponent, match_status
FROM s, LATERAL (SELECT unnest(generate_series(1, n)) AS k) g
