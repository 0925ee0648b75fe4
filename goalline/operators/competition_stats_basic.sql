-- Per competition and season: teams and unrounded goal means.
SELECT competition_code, competition_name, season, count(*) AS match_count,
       count(DISTINCT home_team_id) AS unique_home_teams, count(DISTINCT away_team_id) AS unique_away_teams,
       avg(fulltime_home) AS avg_home_goals, avg(fulltime_away) AS avg_away_goals
FROM match_results
GROUP BY competition_code, competition_name, season
ORDER BY competition_code NULLS LAST, season NULLS LAST
