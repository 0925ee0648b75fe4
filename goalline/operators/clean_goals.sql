-- Trim text, drop goals without match key or time, earliest row per event id.
WITH t AS (
  SELECT regexp_replace(event_id, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS event_id, match_id, event_ts, minute, regexp_replace(league, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS league,
         regexp_replace(season, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS season, regexp_replace(home_team, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS home_team, regexp_replace(away_team, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS away_team,
         scorer_team_id, regexp_replace(scorer_team, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS scorer_team, is_home, regexp_replace(scorer, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS scorer,
         regexp_replace(goal_type, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS goal_type, regexp_replace(match_key, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS match_key
  FROM goal_archive
), k AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_ts, match_id NULLS LAST, minute NULLS LAST,
           league NULLS LAST, season NULLS LAST, home_team NULLS LAST, away_team NULLS LAST,
           scorer_team_id NULLS LAST, scorer_team NULLS LAST, is_home NULLS LAST, scorer NULLS LAST,
           goal_type NULLS LAST, match_key NULLS LAST) AS rn
  FROM t WHERE match_key IS NOT NULL AND match_key <> '' AND event_ts IS NOT NULL
)
SELECT event_id, match_id, event_ts, minute, league, season, home_team, away_team, scorer_team_id, scorer_team,
       is_home, scorer, goal_type, match_key
FROM k WHERE rn = 1
