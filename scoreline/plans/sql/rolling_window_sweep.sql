-- The form baseline for windows 1 to 10.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1), nz AS (SELECT * FROM cur WHERE NOT (team_1_score IS NOT DISTINCT FROM 0 AND team_2_score IS NOT DISTINCT FROM 0)), tr AS (SELECT unique_id, match_id, match_date, venue, city, state, neutral_site, indoor, competition, season, 1 AS side, team_1_id AS id, team_1_home_away AS home_away, team_1_score AS score, team_1_winner AS winner, team_2_id AS id_opposition, team_2_home_away AS home_away_opposition, team_2_score AS score_opposition, team_2_winner AS winner_opposition FROM nz UNION ALL SELECT unique_id, match_id, match_date, venue, city, state, neutral_site, indoor, competition, season, 2, team_2_id, team_2_home_away, team_2_score, team_2_winner, team_1_id, team_1_home_away, team_1_score, team_1_winner FROM nz),
med AS (SELECT median(score::DOUBLE) AS m FROM tr),
f AS (SELECT score
  , CASE WHEN id IS NOT NULL AND count(score) OVER w1 = 1 THEN avg(score) OVER w1 END AS f1
  , CASE WHEN id IS NOT NULL AND count(score) OVER w2 = 2 THEN avg(score) OVER w2 END AS f2
  , CASE WHEN id IS NOT NULL AND count(score) OVER w3 = 3 THEN avg(score) OVER w3 END AS f3
  , CASE WHEN id IS NOT NULL AND count(score) OVER w4 = 4 THEN avg(score) OVER w4 END AS f4
  , CASE WHEN id IS NOT NULL AND count(score) OVER w5 = 5 THEN avg(score) OVER w5 END AS f5
  , CASE WHEN id IS NOT NULL AND count(score) OVER w6 = 6 THEN avg(score) OVER w6 END AS f6
  , CASE WHEN id IS NOT NULL AND count(score) OVER w7 = 7 THEN avg(score) OVER w7 END AS f7
  , CASE WHEN id IS NOT NULL AND count(score) OVER w8 = 8 THEN avg(score) OVER w8 END AS f8
  , CASE WHEN id IS NOT NULL AND count(score) OVER w9 = 9 THEN avg(score) OVER w9 END AS f9
  , CASE WHEN id IS NOT NULL AND count(score) OVER w10 = 10 THEN avg(score) OVER w10 END AS f10
  FROM tr WINDOW
  w1 AS (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING),
  w2 AS (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING),
  w3 AS (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
  w4 AS (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
  w5 AS (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
  w6 AS (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
  w7 AS (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
  w8 AS (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING),
  w9 AS (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING),
  w10 AS (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT 1 AS window, count(*) AS team_rows, (SELECT m FROM med) AS median_score, avg(abs(score - coalesce(f1, (SELECT m FROM med)))) AS mae FROM f WHERE score IS NOT NULL
UNION ALL
SELECT 2 AS window, count(*) AS team_rows, (SELECT m FROM med) AS median_score, avg(abs(score - coalesce(f2, (SELECT m FROM med)))) AS mae FROM f WHERE score IS NOT NULL
UNION ALL
SELECT 3 AS window, count(*) AS team_rows, (SELECT m FROM med) AS median_score, avg(abs(score - coalesce(f3, (SELECT m FROM med)))) AS mae FROM f WHERE score IS NOT NULL
UNION ALL
SELECT 4 AS window, count(*) AS team_rows, (SELECT m FROM med) AS median_score, avg(abs(score - coalesce(f4, (SELECT m FROM med)))) AS mae FROM f WHERE score IS NOT NULL
UNION ALL
SELECT 5 AS window, count(*) AS team_rows, (SELECT m FROM med) AS median_score, avg(abs(score - coalesce(f5, (SELECT m FROM med)))) AS mae FROM f WHERE score IS NOT NULL
UNION ALL
SELECT 6 AS window, count(*) AS team_rows, (SELECT m FROM med) AS median_score, avg(abs(score - coalesce(f6, (SELECT m FROM med)))) AS mae FROM f WHERE score IS NOT NULL
UNION ALL
SELECT 7 AS window, count(*) AS team_rows, (SELECT m FROM med) AS median_score, avg(abs(score - coalesce(f7, (SELECT m FROM med)))) AS mae FROM f WHERE score IS NOT NULL
UNION ALL
SELECT 8 AS window, count(*) AS team_rows, (SELECT m FROM med) AS median_score, avg(abs(score - coalesce(f8, (SELECT m FROM med)))) AS mae FROM f WHERE score IS NOT NULL
UNION ALL
SELECT 9 AS window, count(*) AS team_rows, (SELECT m FROM med) AS median_score, avg(abs(score - coalesce(f9, (SELECT m FROM med)))) AS mae FROM f WHERE score IS NOT NULL
UNION ALL
SELECT 10 AS window, count(*) AS team_rows, (SELECT m FROM med) AS median_score, avg(abs(score - coalesce(f10, (SELECT m FROM med)))) AS mae FROM f WHERE score IS NOT NULL
