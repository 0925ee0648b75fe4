-- Match rows that have a season.
SELECT * FROM match_results WHERE season IS NOT NULL
