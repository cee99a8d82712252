-- Previous match of each team in either slot.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1), nz AS (SELECT * FROM cur WHERE NOT (team_1_score IS NOT DISTINCT FROM 0 AND team_2_score IS NOT DISTINCT FROM 0)), tr AS (SELECT unique_id, match_id, match_date, venue, city, state, neutral_site, indoor, competition, season, 1 AS side, team_1_id AS id, team_1_home_away AS home_away, team_1_score AS score, team_1_winner AS winner, team_2_id AS id_opposition, team_2_home_away AS home_away_opposition, team_2_score AS score_opposition, team_2_winner AS winner_opposition FROM nz UNION ALL SELECT unique_id, match_id, match_date, venue, city, state, neutral_site, indoor, competition, season, 2, team_2_id, team_2_home_away, team_2_score, team_2_winner, team_1_id, team_1_home_away, team_1_score, team_1_winner FROM nz),
r AS (SELECT *, CASE WHEN score > score_opposition THEN 'win' WHEN score = score_opposition THEN 'draw'
                     WHEN score < score_opposition THEN 'loss' END AS result FROM tr)
SELECT unique_id, side, id,
       CASE WHEN id IS NOT NULL THEN lag(score) OVER (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side) END AS prev_score,
       CASE WHEN id IS NOT NULL THEN lag(score_opposition) OVER (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side) END AS prev_score_against,
       CASE WHEN id IS NOT NULL THEN lag(result) OVER (PARTITION BY id ORDER BY match_date ASC NULLS LAST, unique_id, side) END AS prev_result
FROM r
