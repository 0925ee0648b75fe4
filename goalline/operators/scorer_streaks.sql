-- Longest run of a team's consecutive matches in which a scorer has a goal.
WITH sheets AS (
  SELECT match_id, any_value(date_utc) AS date_utc, any_value(home_team_id) AS home, any_value(away_team_id) AS away, any_value(goals) AS goals
  FROM match_sheets GROUP BY match_id HAVING home <> away
), played AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY date_utc, match_id) AS number
  FROM (SELECT match_id, date_utc, home AS team_id, true AS is_home, goals FROM sheets
        UNION ALL SELECT match_id, date_utc, away, false, goals FROM sheets)
), scored AS (
  SELECT DISTINCT team_id, date_utc, number, regexp_replace(goal.scorer, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS scorer
  FROM (SELECT team_id, date_utc, number, is_home, unnest(goals) AS goal FROM played) WHERE goal.is_home = is_home
), runs AS (
  SELECT team_id, scorer, count(*) AS longest_run, min(date_utc) AS first_match, max(date_utc) AS last_match, min(number) AS number
  FROM (SELECT *, number - row_number() OVER (PARTITION BY team_id, scorer ORDER BY number) AS run FROM scored WHERE scorer <> '')
  GROUP BY team_id, scorer, run
)
SELECT team_id, scorer, longest_run, first_match, last_match
FROM runs QUALIFY row_number() OVER (PARTITION BY team_id, scorer ORDER BY longest_run DESC, number) = 1
