-- Matches with at least four goals, with venue, crowd and stored outcome.
SELECT match_id, date_utc, home_team, away_team, fulltime_home, fulltime_away,
       fulltime_home + fulltime_away AS total_goals, competition_name, season, stadium, attendance, match_outcome
FROM match_results
WHERE fulltime_home + fulltime_away >= 4
ORDER BY total_goals DESC, date_utc DESC NULLS LAST
