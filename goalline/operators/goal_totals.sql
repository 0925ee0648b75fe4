-- Matches read, matches with goals, total goals.
SELECT count(*) AS matches_processed,
       count(*) FILTER (WHERE fulltime_home + fulltime_away > 0) AS matches_with_goals,
       CAST(coalesce(sum(fulltime_home + fulltime_away), 0) AS BIGINT) AS total_goals
FROM match_results
