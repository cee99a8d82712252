-- The scrape without 0-0 rows.
SELECT * FROM match_results
WHERE NOT (team_1_score IS NOT DISTINCT FROM 0 AND team_2_score IS NOT DISTINCT FROM 0)
