-- The first kick-off at which a league's leader has more points than any other team can still reach.
WITH versions AS (
  SELECT DISTINCT match_id, competition_code, season, home_team_id, away_team_id, date_utc, fulltime_home AS h, fulltime_away AS a
  FROM match_results
  WHERE stage = 'REGULAR_SEASON' AND competition_code IS NOT NULL AND season IS NOT NULL AND home_team_id <> away_team_id
), matches AS (
  SELECT *, CASE WHEN h IS NOT NULL AND a IS NOT NULL THEN date_utc END AS played_at
  FROM versions QUALIFY count(*) OVER (PARTITION BY match_id) = 1
), sides AS (
  SELECT competition_code, season, home_team_id AS team_id, played_at, CASE WHEN h > a THEN 3 WHEN h = a THEN 1 ELSE 0 END AS won FROM matches
  UNION ALL
  SELECT competition_code, season, away_team_id, played_at, CASE WHEN a > h THEN 3 WHEN h = a THEN 1 ELSE 0 END FROM matches
), moments AS (
  SELECT DISTINCT competition_code, season, played_at AS moment FROM matches WHERE played_at IS NOT NULL
), standings AS (
  SELECT competition_code, season, moment, team_id,
         sum(CASE WHEN played_at <= moment THEN won ELSE 0 END) AS points,
         sum(CASE WHEN played_at <= moment THEN won ELSE 3 END) AS reach
  FROM moments JOIN sides USING (competition_code, season)
  GROUP BY competition_code, season, moment, team_id
), leaders AS (
  SELECT *, lead(reach) OVER best AS next_reach, row_number() OVER best AS place
  FROM standings WINDOW best AS (PARTITION BY competition_code, season, moment ORDER BY reach DESC)
), decided AS (
  SELECT competition_code, season, min(moment) AS decided_at, arg_min(team_id, moment) AS champion_id
  FROM leaders WHERE place = 1 AND points > next_reach GROUP BY competition_code, season
)
SELECT competition_code, season, any_value(champion_id) AS champion_id, any_value(decided_at) AS decided_at,
       CASE WHEN any_value(decided_at) IS NOT NULL THEN count(*) FILTER (played_at IS NULL OR played_at > decided_at) END AS matches_left
FROM matches LEFT JOIN decided USING (competition_code, season)
GROUP BY competition_code, season
