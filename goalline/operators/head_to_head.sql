-- All-time record of each unordered pair of teams.
WITH r AS (
  SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
         CASE WHEN home_team_id < away_team_id THEN fulltime_home ELSE fulltime_away END AS ga,
         CASE WHEN home_team_id < away_team_id THEN fulltime_away ELSE fulltime_home END AS gb
  FROM match_results
  WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND fulltime_home IS NOT NULL
    AND fulltime_away IS NOT NULL AND home_team_id <> away_team_id
)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ga > gb) AS wins_a,
       count(*) FILTER (WHERE ga < gb) AS wins_b, count(*) FILTER (WHERE ga = gb) AS draws,
       CAST(sum(ga) AS BIGINT) AS goals_a, CAST(sum(gb) AS BIGINT) AS goals_b
FROM r GROUP BY team_a, team_b
