-- Every match with stored details and a result label from the score.
SELECT match_id, date_utc, season, matchday, stage, competition_code, competition_name, home_team_id, home_team,
       away_team_id, away_team, fulltime_home, fulltime_away, halftime_home, halftime_away, goal_difference,
       total_goals, match_outcome, home_points, away_points, referee_id, referee, stadium, attendance,
       CASE WHEN fulltime_home > fulltime_away THEN 'Home Win' WHEN fulltime_away > fulltime_home THEN 'Away Win'
            ELSE 'Draw' END AS result_type
FROM match_results
ORDER BY date_utc DESC NULLS LAST
