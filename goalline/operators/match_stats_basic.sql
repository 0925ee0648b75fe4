-- Basic one-row overview of the match table.
SELECT count(*) AS total_matches,
       count(DISTINCT competition_code) AS total_competitions,
       count(DISTINCT season) AS total_seasons,
       count(DISTINCT home_team_id) AS total_teams,
       min(date_utc) AS first_match_date,
       max(date_utc) AS last_match_date
FROM match_results
