-- Load check of the match table.
SELECT count(*) AS total_rows, count(DISTINCT match_id) AS unique_matches,
       count(DISTINCT home_team_id) AS unique_teams, min(date_utc) AS first_date, max(date_utc) AS last_date
FROM match_results
