-- Every name each team id has carried.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1),
p AS (SELECT unique_id, match_date, team_1_id AS team_id, team_1_name AS name FROM cur
      UNION SELECT unique_id, match_date, team_2_id, team_2_name FROM cur)
SELECT team_id, name, count(*) AS matches, min(match_date) AS first_date, max(match_date) AS last_date
FROM p WHERE team_id IS NOT NULL AND name IS NOT NULL GROUP BY team_id, name
