-- Each team's previous five results and points before every played match.
WITH p AS (
  SELECT * FROM match_results
  WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND fulltime_home IS NOT NULL
    AND fulltime_away IS NOT NULL AND date_utc IS NOT NULL
), s AS (
  SELECT home_team_id AS team_id, match_id, date_utc, true AS is_home, fulltime_home AS gf, fulltime_away AS ga FROM p
  UNION ALL
  SELECT away_team_id, match_id, date_utc, false, fulltime_away, fulltime_home FROM p
), r AS (
  SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS res,
         CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts
  FROM s
)
SELECT team_id, match_id, date_utc, is_home,
       coalesce(string_agg(res, '') OVER w, '') AS form,
       count(*) OVER w AS form_matches,
       CAST(coalesce(sum(pts) OVER w, 0) AS BIGINT) AS form_points
FROM r
WINDOW w AS (PARTITION BY team_id ORDER BY date_utc, match_id, is_home, gf, ga ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
