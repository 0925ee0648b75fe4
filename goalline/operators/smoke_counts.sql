-- Rows and distinct home team names.
SELECT count(*) AS total_matches, count(DISTINCT home_team) AS total_teams FROM match_results
