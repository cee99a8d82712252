-- Exact pooled median of both sides' scores, with and without 0-0 matches.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1),
p AS (SELECT team_1_score AS s, (team_1_score IS NOT DISTINCT FROM 0 AND team_2_score IS NOT DISTINCT FROM 0) AS nil FROM cur
      UNION ALL SELECT team_2_score, (team_1_score IS NOT DISTINCT FROM 0 AND team_2_score IS NOT DISTINCT FROM 0) FROM cur)
SELECT 'all_matches' AS population, count(s) AS n, median(s::DOUBLE) AS median FROM p
UNION ALL
SELECT 'without_nil_draws', count(s), median(s::DOUBLE) FROM p WHERE NOT nil
