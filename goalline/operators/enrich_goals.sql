-- Goals with competition, season, kick-off and final score from the match table.
WITH lookup AS (
  SELECT k, true AS matched,
         CASE WHEN count(competition_code) = count(*) AND min(competition_code) = max(competition_code) THEN min(competition_code) END AS competition_code,
         CASE WHEN count(competition_name) = count(*) AND min(competition_name) = max(competition_name) THEN min(competition_name) END AS competition_name,
         CASE WHEN count(season) = count(*) AND min(season) = max(season) THEN min(season) END AS match_season,
         CASE WHEN count(date_utc) = count(*) AND min(date_utc) = max(date_utc) THEN min(date_utc) END AS kickoff_utc,
         CASE WHEN count(fulltime_home) = count(*) AND min(fulltime_home) = max(fulltime_home) THEN min(fulltime_home) END AS final_home,
         CASE WHEN count(fulltime_away) = count(*) AND min(fulltime_away) = max(fulltime_away) THEN min(fulltime_away) END AS final_away
  FROM (
    SELECT '#' || CAST(match_id AS VARCHAR) AS k, * FROM match_results
    UNION ALL
    SELECT 'match_' || strftime(date_utc, '%Y-%m-%d') || '_' || home_team || '_' || away_team, * FROM match_results
  ) WHERE k IS NOT NULL GROUP BY k
), enriched AS (
  SELECT g.*, coalesce(l.matched, false) AS matched, l.competition_code, l.competition_name, l.match_season,
         l.kickoff_utc, l.final_home, l.final_away
  FROM goal_archive g LEFT JOIN lookup l
    ON l.k = CASE WHEN g.match_id IS NOT NULL THEN '#' || CAST(g.match_id AS VARCHAR) ELSE g.match_key END
)
SELECT * FROM enriched
