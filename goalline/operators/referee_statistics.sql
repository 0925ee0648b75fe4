-- Per referee: matches, goal mean, cards, home win rate, date span.
SELECT referee_id, referee, count(*) AS total_matches,
       CASE WHEN (count(fulltime_home + fulltime_away)) IS NULL OR (count(fulltime_home + fulltime_away)) = 0 OR (sum(fulltime_home + fulltime_away)) IS NULL THEN NULL ELSE sign(sum(fulltime_home + fulltime_away)) * CAST((200 * abs(sum(fulltime_home + fulltime_away)) + (count(fulltime_home + fulltime_away))) // (2 * (count(fulltime_home + fulltime_away))) AS DOUBLE) / 100 END AS avg_goals_per_match,
       CAST(sum(yellow_cards_home + yellow_cards_away) AS BIGINT) AS total_yellow_cards,
       CAST(sum(red_cards_home + red_cards_away) AS BIGINT) AS total_red_cards,
       CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (100 * sum(CASE WHEN fulltime_home > fulltime_away THEN 1 ELSE 0 END)) IS NULL THEN NULL ELSE sign(100 * sum(CASE WHEN fulltime_home > fulltime_away THEN 1 ELSE 0 END)) * CAST((200 * abs(100 * sum(CASE WHEN fulltime_home > fulltime_away THEN 1 ELSE 0 END)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS home_win_percentage,
       min(date_utc) AS first_match, max(date_utc) AS last_match
FROM match_results
GROUP BY referee_id, referee
ORDER BY total_matches DESC
