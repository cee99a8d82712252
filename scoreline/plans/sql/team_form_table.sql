-- Team form under both meanings of history; nothing dropped, not imputed.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1), tr AS (SELECT unique_id, match_date, neutral_site, competition, season, 1 AS side, team_1_id AS id, team_1_home_away AS home_away, team_1_score AS score, team_2_score AS score_opposition FROM cur UNION ALL SELECT unique_id, match_date, neutral_site, competition, season, 2, team_2_id, team_2_home_away, team_2_score, team_1_score FROM cur)
SELECT unique_id, side, id, season, score,
  CASE WHEN id IS NOT NULL THEN lag(score) OVER t END AS team_prev_score,
  CASE WHEN id IS NOT NULL AND count(score) OVER t5 = 5 THEN avg(score) OVER t5 END AS team_rolling_5_score,
  CASE WHEN id IS NOT NULL THEN lag(score) OVER s END AS slot_prev_score,
  CASE WHEN id IS NOT NULL AND count(score) OVER s5 = 5 THEN avg(score) OVER s5 END AS slot_rolling_5_score
FROM tr
WINDOW t AS (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side), t5 AS (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       s AS (PARTITION BY side, id ORDER BY match_date ASC NULLS LAST, unique_id), s5 AS (PARTITION BY side, id ORDER BY match_date ASC NULLS LAST, unique_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
