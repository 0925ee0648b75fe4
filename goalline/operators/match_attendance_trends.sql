-- Per competition and known season: recorded crowds, their share, mean and maximum.
SELECT competition_code, season, count(*) AS matches, count(attendance) AS matches_with_attendance,
       avg(attendance) AS avg_attendance, max(attendance) AS max_attendance,
       count(attendance) / count(*) AS attendance_share
FROM match_results WHERE season IS NOT NULL
GROUP BY competition_code, season
