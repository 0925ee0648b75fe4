-- Rows whose stored difference, total, outcome or points contradict the score.
WITH e AS (
  SELECT match_id, fulltime_home, fulltime_away, [
    CASE WHEN away_points IS DISTINCT FROM (CASE WHEN fulltime_home < fulltime_away THEN 3 WHEN fulltime_home = fulltime_away THEN 1 ELSE 0 END) THEN 'away_points' END,
    CASE WHEN goal_difference IS DISTINCT FROM fulltime_home - fulltime_away THEN 'goal_difference' END,
    CASE WHEN home_points IS DISTINCT FROM (CASE WHEN fulltime_home > fulltime_away THEN 3 WHEN fulltime_home = fulltime_away THEN 1 ELSE 0 END) THEN 'home_points' END,
    CASE WHEN match_outcome IS DISTINCT FROM (CASE WHEN fulltime_home > fulltime_away THEN 'HOME_WIN' WHEN fulltime_home < fulltime_away THEN 'AWAY_WIN' ELSE 'DRAW' END) THEN 'match_outcome' END,
    CASE WHEN total_goals IS DISTINCT FROM fulltime_home + fulltime_away THEN 'total_goals' END
  ] AS flags
  FROM match_results WHERE fulltime_home IS NOT NULL AND fulltime_away IS NOT NULL
)
SELECT match_id, fulltime_home, fulltime_away, list_filter(flags, lambda x: x IS NOT NULL) AS bad_fields
FROM e WHERE len(list_filter(flags, lambda x: x IS NOT NULL)) > 0
