-- The ten earliest current matches.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1)
SELECT row_number() OVER (ORDER BY match_date ASC NULLS LAST, unique_id) AS position, unique_id, match_date,
       team_1_id, team_2_id, team_1_score, team_2_score, competition
FROM cur ORDER BY match_date ASC NULLS LAST, unique_id LIMIT 10
