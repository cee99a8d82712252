-- Record between every pair of teams that met.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1), nz AS (SELECT * FROM cur WHERE NOT (team_1_score IS NOT DISTINCT FROM 0 AND team_2_score IS NOT DISTINCT FROM 0)),
p AS (SELECT least(team_1_id, team_2_id) AS team_a, greatest(team_1_id, team_2_id) AS team_b,
             CASE WHEN team_1_id < team_2_id THEN team_1_score ELSE team_2_score END AS a,
             CASE WHEN team_1_id < team_2_id THEN team_2_score ELSE team_1_score END AS b, match_date
      FROM nz WHERE team_1_id IS NOT NULL AND team_2_id IS NOT NULL AND team_1_id <> team_2_id)
SELECT team_a, team_b, count(*) AS meetings,
       count(*) FILTER (WHERE a > b) AS a_wins, count(*) FILTER (WHERE a < b) AS b_wins,
       count(*) FILTER (WHERE a = b) AS draws,
       coalesce(sum(a) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL), 0) AS a_points,
       coalesce(sum(b) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL), 0) AS b_points,
       max(match_date) AS last_met
FROM p GROUP BY team_a, team_b
