-- League table with positions per competition and season.
WITH m AS (
  SELECT * FROM match_results
  WHERE competition_code IS NOT NULL AND season IS NOT NULL AND home_team_id IS NOT NULL
    AND away_team_id IS NOT NULL AND fulltime_home IS NOT NULL AND fulltime_away IS NOT NULL
), s AS (
  SELECT competition_code, season, home_team_id AS team_id, fulltime_home AS gf, fulltime_away AS ga FROM m
  UNION ALL SELECT competition_code, season, away_team_id, fulltime_away, fulltime_home FROM m
), t AS (
  SELECT competition_code, season, team_id, count(*) AS played,
         count(*) FILTER (WHERE gf > ga) AS wins, count(*) FILTER (WHERE gf = ga) AS draws,
         count(*) FILTER (WHERE gf < ga) AS losses, CAST(sum(gf) AS BIGINT) AS goals_for,
         CAST(sum(ga) AS BIGINT) AS goals_against
  FROM s GROUP BY competition_code, season, team_id
)
SELECT competition_code, season, team_id,
       CAST(row_number() OVER (PARTITION BY competition_code, season
            ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC, goals_for DESC, team_id) AS INTEGER) AS position,
       played, wins, draws, losses, goals_for, goals_against, goals_for - goals_against AS goal_difference,
       3 * wins + draws AS points
FROM t
