-- Two rows comparing all home sides with all away sides.
WITH g AS (
  SELECT count(*) AS n,
         sum(fulltime_home) AS sh, count(fulltime_home) AS ch, sum(fulltime_away) AS sa, count(fulltime_away) AS ca,
         sum(home_points) AS ph, count(home_points) AS cph, sum(away_points) AS pa, count(away_points) AS cpa,
         sum(CASE WHEN fulltime_home > fulltime_away THEN 1 ELSE 0 END) AS hw,
         sum(CASE WHEN fulltime_home = fulltime_away THEN 1 ELSE 0 END) AS dr,
         sum(CASE WHEN fulltime_home < fulltime_away THEN 1 ELSE 0 END) AS aw
  FROM match_results
)
SELECT 'Home' AS location, n AS matches, CASE WHEN (ch) IS NULL OR (ch) = 0 OR (sh) IS NULL THEN NULL ELSE sign(sh) * CAST((200 * abs(sh) + (ch)) // (2 * (ch)) AS DOUBLE) / 100 END AS avg_goals_scored, CASE WHEN (ca) IS NULL OR (ca) = 0 OR (sa) IS NULL THEN NULL ELSE sign(sa) * CAST((200 * abs(sa) + (ca)) // (2 * (ca)) AS DOUBLE) / 100 END AS avg_goals_conceded,
       CASE WHEN (cph) IS NULL OR (cph) = 0 OR (ph) IS NULL THEN NULL ELSE sign(ph) * CAST((200 * abs(ph) + (cph)) // (2 * (cph)) AS DOUBLE) / 100 END AS avg_points_per_match, CAST(hw AS BIGINT) AS wins, CAST(dr AS BIGINT) AS draws,
       CAST(aw AS BIGINT) AS losses, CASE WHEN (n) IS NULL OR (n) = 0 OR (100 * hw) IS NULL THEN NULL ELSE sign(100 * hw) * CAST((200 * abs(100 * hw) + (n)) // (2 * (n)) AS DOUBLE) / 100 END AS win_percentage FROM g
UNION ALL
SELECT 'Away', n, CASE WHEN (ca) IS NULL OR (ca) = 0 OR (sa) IS NULL THEN NULL ELSE sign(sa) * CAST((200 * abs(sa) + (ca)) // (2 * (ca)) AS DOUBLE) / 100 END, CASE WHEN (ch) IS NULL OR (ch) = 0 OR (sh) IS NULL THEN NULL ELSE sign(sh) * CAST((200 * abs(sh) + (ch)) // (2 * (ch)) AS DOUBLE) / 100 END, CASE WHEN (cpa) IS NULL OR (cpa) = 0 OR (pa) IS NULL THEN NULL ELSE sign(pa) * CAST((200 * abs(pa) + (cpa)) // (2 * (cpa)) AS DOUBLE) / 100 END, CAST(aw AS BIGINT), CAST(dr AS BIGINT),
       CAST(hw AS BIGINT), CASE WHEN (n) IS NULL OR (n) = 0 OR (100 * aw) IS NULL THEN NULL ELSE sign(100 * aw) * CAST((200 * abs(100 * aw) + (n)) // (2 * (n)) AS DOUBLE) / 100 END FROM g
ORDER BY location
