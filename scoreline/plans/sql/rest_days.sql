-- Days since each team's previous match and since its opponent's.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1), nz AS (SELECT * FROM cur WHERE NOT (team_1_score IS NOT DISTINCT FROM 0 AND team_2_score IS NOT DISTINCT FROM 0)), tr AS (SELECT unique_id, match_date, competition, season, 1 AS side, team_1_id AS id, team_1_score AS score, team_2_score AS score_opposition FROM nz UNION ALL SELECT unique_id, match_date, competition, season, 2, team_2_id, team_2_score, team_1_score FROM nz),
r AS (SELECT unique_id, side, id,
        CASE WHEN id IS NOT NULL THEN (epoch(match_date) - epoch(lag(match_date) OVER (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side))) / 86400.0 END
          AS rest_days
      FROM tr)
SELECT a.unique_id, a.side, a.id, a.rest_days, b.rest_days AS opponent_rest_days
FROM r a JOIN r b ON a.unique_id = b.unique_id AND a.side <> b.side
