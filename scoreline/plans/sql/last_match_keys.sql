-- Team rows, ids and scores for the five greatest match keys.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1), nz AS (SELECT * FROM cur WHERE NOT (team_1_score IS NOT DISTINCT FROM 0 AND team_2_score IS NOT DISTINCT FROM 0)), tr AS (SELECT unique_id, match_id, match_date, venue, city, state, neutral_site, indoor, competition, season, 1 AS side, team_1_id AS id, team_1_home_away AS home_away, team_1_score AS score, team_1_winner AS winner, team_2_id AS id_opposition, team_2_home_away AS home_away_opposition, team_2_score AS score_opposition, team_2_winner AS winner_opposition FROM nz UNION ALL SELECT unique_id, match_id, match_date, venue, city, state, neutral_site, indoor, competition, season, 2, team_2_id, team_2_home_away, team_2_score, team_2_winner, team_1_id, team_1_home_away, team_1_score, team_1_winner FROM nz)
SELECT unique_id, count(*) AS team_rows, count(id) AS ids, count(score) AS scores
FROM tr GROUP BY unique_id ORDER BY unique_id DESC LIMIT 5
