-- Previous match in the same slot: points scored and conceded.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1)
SELECT unique_id,
  CASE WHEN team_1_id IS NOT NULL THEN lag(team_1_score) OVER (PARTITION BY team_1_id ORDER BY match_date ASC NULLS LAST, unique_id) END AS team_1_prev_score,
  CASE WHEN team_1_id IS NOT NULL THEN lag(team_2_score) OVER (PARTITION BY team_1_id ORDER BY match_date ASC NULLS LAST, unique_id) END AS team_1_prev_conceded,
  CASE WHEN team_2_id IS NOT NULL THEN lag(team_2_score) OVER (PARTITION BY team_2_id ORDER BY match_date ASC NULLS LAST, unique_id) END AS team_2_prev_score,
  CASE WHEN team_2_id IS NOT NULL THEN lag(team_1_score) OVER (PARTITION BY team_2_id ORDER BY match_date ASC NULLS LAST, unique_id) END AS team_2_prev_conceded
FROM cur
