-- Goals of the dashboard's default leagues.
SELECT * FROM goal_archive WHERE league IN ('Northvale League', 'NVL')
