-- The ten players with most goals.
SELECT scorer, count(*) AS goals FROM goal_archive WHERE scorer IS NOT NULL
GROUP BY scorer ORDER BY goals DESC, scorer LIMIT 10
