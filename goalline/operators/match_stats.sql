-- One-row overview of the match table.
SELECT count(*) AS total_matches,
       count(DISTINCT competition_name) AS total_competitions,
       count(DISTINCT season) AS total_seasons,
       count(DISTINCT CASE WHEN home_team IS NOT NULL THEN home_team_id END) AS total_teams,
       min(date_utc) AS first_match_date,
       max(date_utc) AS last_match_date,
       CASE WHEN (count(fulltime_home + fulltime_away)) IS NULL OR (count(fulltime_home + fulltime_away)) = 0 OR (sum(fulltime_home + fulltime_away)) IS NULL THEN NULL ELSE sign(sum(fulltime_home + fulltime_away)) * CAST((200 * abs(sum(fulltime_home + fulltime_away)) + (count(fulltime_home + fulltime_away))) // (2 * (count(fulltime_home + fulltime_away))) AS DOUBLE) / 100 END AS avg_goals_per_match,
       max(fulltime_home + fulltime_away) AS max_goals_in_match
FROM match_results
