-- Previous result in the same slot.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1), r AS (SELECT *, CASE WHEN team_1_score > team_2_score THEN 'win' WHEN team_1_score = team_2_score THEN 'draw' WHEN team_1_score < team_2_score THEN 'loss' END AS r1, CASE WHEN team_2_score > team_1_score THEN 'win' WHEN team_2_score = team_1_score THEN 'draw' WHEN team_2_score < team_1_score THEN 'loss' END AS r2 FROM cur)
SELECT unique_id,
  CASE WHEN team_1_id IS NOT NULL THEN lag(r1) OVER (PARTITION BY team_1_id ORDER BY match_date ASC NULLS LAST, unique_id) END AS team_1_prev_result,
  CASE WHEN team_2_id IS NOT NULL THEN lag(r2) OVER (PARTITION BY team_2_id ORDER BY match_date ASC NULLS LAST, unique_id) END AS team_2_prev_result
FROM r
