-- How matches ended, by minute and the goal difference then.
WITH sheets AS (
  SELECT match_id, any_value(goals) AS goals FROM match_sheets GROUP BY match_id
), usable AS (
  SELECT goals FROM sheets WHERE len([g FOR g IN goals IF g IS NULL OR g.minute IS NULL OR g.is_home IS NULL]) = 0
), states AS (
  SELECT CAST(minute AS INT) AS minute,
         CAST(len([g FOR g IN goals IF g.is_home AND g.minute <= minute]) - len([g FOR g IN goals IF NOT g.is_home AND g.minute <= minute]) AS INT) AS goal_difference,
         len([g FOR g IN goals IF g.is_home]) - len([g FOR g IN goals IF NOT g.is_home]) AS final
  FROM usable, range(91) AS minutes(minute)
)
SELECT minute, goal_difference, count(*) AS matches,
       avg(CAST(final > 0 AS INT)) AS home_win, avg(CAST(final = 0 AS INT)) AS draw, avg(CAST(final < 0 AS INT)) AS away_win
FROM states GROUP BY minute, goal_difference
