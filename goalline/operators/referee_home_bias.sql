-- Home win rate and cards of each referee beside the averages of the competitions refereed.
WITH m AS (
  SELECT competition_code, referee_id, referee,
         CASE WHEN fulltime_home > fulltime_away THEN 1.0 WHEN fulltime_home <= fulltime_away THEN 0.0 END AS home_win,
         CASE WHEN yellow_cards_away + red_cards_away IS NOT NULL THEN yellow_cards_home + red_cards_home END AS home_cards,
         CASE WHEN yellow_cards_home + red_cards_home IS NOT NULL THEN yellow_cards_away + red_cards_away END AS away_cards
  FROM match_results WHERE competition_code IS NOT NULL
), c AS (
  SELECT competition_code, avg(home_win) AS home_win, avg(home_cards) AS home_cards, avg(away_cards) AS away_cards FROM m GROUP BY competition_code
)
SELECT referee_id, min(referee) AS referee,
       count(m.home_win) AS scored_matches, avg(m.home_win) AS home_win_rate, avg(c.home_win) FILTER (WHERE m.home_win IS NOT NULL) AS expected_home_win_rate,
       count(m.home_cards) AS card_matches, avg(m.home_cards) AS home_cards, avg(c.home_cards) FILTER (WHERE m.home_cards IS NOT NULL) AS expected_home_cards,
       avg(m.away_cards) AS away_cards, avg(c.away_cards) FILTER (WHERE m.away_cards IS NOT NULL) AS expected_away_cards
FROM m JOIN c USING (competition_code) WHERE referee_id IS NOT NULL GROUP BY referee_id
