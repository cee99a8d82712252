-- Five-match means of points scored and conceded in the same slot.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1)
SELECT unique_id,
  CASE WHEN team_1_id IS NOT NULL AND count(team_1_score) OVER a = 5 THEN avg(team_1_score) OVER a END AS team_1_rolling_score,
  CASE WHEN team_1_id IS NOT NULL AND count(team_2_score) OVER a = 5 THEN avg(team_2_score) OVER a END AS team_1_rolling_conceded,
  CASE WHEN team_2_id IS NOT NULL AND count(team_2_score) OVER b = 5 THEN avg(team_2_score) OVER b END AS team_2_rolling_score,
  CASE WHEN team_2_id IS NOT NULL AND count(team_1_score) OVER b = 5 THEN avg(team_1_score) OVER b END AS team_2_rolling_conceded
FROM cur
WINDOW a AS (PARTITION BY team_1_id ORDER BY match_date ASC NULLS LAST, unique_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), b AS (PARTITION BY team_2_id ORDER BY match_date ASC NULLS LAST, unique_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
