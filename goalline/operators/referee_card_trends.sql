-- Per referee and known season: cards per match and the change from the previous season.
WITH s AS (
  SELECT referee_id, referee, season, count(*) AS matches,
         avg(yellow_cards_home + yellow_cards_away) AS yellow_per_match,
         avg(red_cards_home + red_cards_away) AS red_per_match
  FROM match_results WHERE season IS NOT NULL
  GROUP BY referee_id, referee, season
)
SELECT *, yellow_per_match - lag(yellow_per_match) OVER (PARTITION BY referee_id, referee ORDER BY season) AS yellow_change
FROM s
