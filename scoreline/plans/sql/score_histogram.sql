-- Team scores in ten equal-width bins.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1), nz AS (SELECT * FROM cur WHERE NOT (team_1_score IS NOT DISTINCT FROM 0 AND team_2_score IS NOT DISTINCT FROM 0)), tr AS (SELECT unique_id, match_id, match_date, venue, city, state, neutral_site, indoor, competition, season, 1 AS side, team_1_id AS id, team_1_home_away AS home_away, team_1_score AS score, team_1_winner AS winner, team_2_id AS id_opposition, team_2_home_away AS home_away_opposition, team_2_score AS score_opposition, team_2_winner AS winner_opposition FROM nz UNION ALL SELECT unique_id, match_id, match_date, venue, city, state, neutral_site, indoor, competition, season, 2, team_2_id, team_2_home_away, team_2_score, team_2_winner, team_1_id, team_1_home_away, team_1_score, team_1_winner FROM nz),
v AS (SELECT score::DOUBLE AS x FROM tr WHERE score IS NOT NULL),
e AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT CAST(least(floor((x - lo) / ((hi - lo) / 10)) + 1, 10) AS INTEGER) AS bin FROM v, e),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
k AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT k.bin, lo + (k.bin - 1) * ((hi - lo) / 10) AS lower, lo + k.bin * ((hi - lo) / 10) AS upper,
       coalesce(c.n, 0) AS count
FROM k CROSS JOIN e LEFT JOIN c ON k.bin = c.bin
