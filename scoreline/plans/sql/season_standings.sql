-- League table per competition and season.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1), nz AS (SELECT * FROM cur WHERE NOT (team_1_score IS NOT DISTINCT FROM 0 AND team_2_score IS NOT DISTINCT FROM 0)), tr AS (SELECT unique_id, match_date, competition, season, 1 AS side, team_1_id AS id, team_1_score AS score, team_2_score AS score_opposition FROM nz UNION ALL SELECT unique_id, match_date, competition, season, 2, team_2_id, team_2_score, team_1_score FROM nz),
t AS (SELECT competition, season, id AS team_id, count(*) AS played,
             count(*) FILTER (WHERE score > score_opposition) AS won,
             count(*) FILTER (WHERE score = score_opposition) AS drawn,
             count(*) FILTER (WHERE score < score_opposition) AS lost,
             sum(score) AS points_for, sum(score_opposition) AS points_against
      FROM tr WHERE id IS NOT NULL AND score IS NOT NULL AND score_opposition IS NOT NULL
      GROUP BY competition, season, id)
SELECT *, row_number() OVER (PARTITION BY competition, season
                             ORDER BY won DESC, points_for - points_against DESC, points_for DESC, team_id) AS position
FROM t
