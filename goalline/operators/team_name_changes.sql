-- Team ids seen under two or more names.
WITH a AS (
  SELECT home_team_id AS team_id, home_team AS team_name, date_utc FROM match_results
  UNION ALL SELECT away_team_id, away_team, date_utc FROM match_results
), p AS (
  SELECT team_id, team_name, count(*) AS matches, min(date_utc) AS first_match, max(date_utc) AS last_match
  FROM a WHERE team_id IS NOT NULL AND team_name IS NOT NULL GROUP BY team_id, team_name
)
SELECT * FROM p WHERE team_id IN (SELECT team_id FROM p GROUP BY team_id HAVING count(*) >= 2)
