-- Own and opponent five-match form (team history) and their difference.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1), nz AS (SELECT * FROM cur WHERE NOT (team_1_score IS NOT DISTINCT FROM 0 AND team_2_score IS NOT DISTINCT FROM 0)), tr AS (SELECT unique_id, match_date, competition, season, 1 AS side, team_1_id AS id, team_1_score AS score, team_2_score AS score_opposition FROM nz UNION ALL SELECT unique_id, match_date, competition, season, 2, team_2_id, team_2_score, team_1_score FROM nz),
f AS (SELECT unique_id, side, id,
        CASE WHEN id IS NOT NULL AND count(score) OVER w = 5 THEN avg(score) OVER w END AS form
      FROM tr WINDOW w AS (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT a.unique_id, a.side, a.id, a.form, b.form AS opponent_form, a.form - b.form AS form_difference
FROM f a JOIN f b ON a.unique_id = b.unique_id AND a.side <> b.side
