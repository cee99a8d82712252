-- Home flag, filled indoor and competition flags per team row.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1), nz AS (SELECT * FROM cur), tr AS (SELECT unique_id, match_id, match_date, venue, city, state, neutral_site, indoor, competition, season, 1 AS side, team_1_id AS id, team_1_home_away AS home_away, team_1_score AS score, team_1_winner AS winner, team_2_id AS id_opposition, team_2_home_away AS home_away_opposition, team_2_score AS score_opposition, team_2_winner AS winner_opposition FROM nz UNION ALL SELECT unique_id, match_id, match_date, venue, city, state, neutral_site, indoor, competition, season, 2, team_2_id, team_2_home_away, team_2_score, team_2_winner, team_1_id, team_1_home_away, team_1_score, team_1_winner FROM nz)
SELECT unique_id, side, coalesce(home_away = 'home', false) AS home, coalesce(indoor, false) AS indoor,
       CAST(coalesce(g.grp = 'international', false) AS INTEGER) AS international_competition,
       CAST(coalesce(g.grp = 'club', false) AS INTEGER) AS club_competition,
       CAST(NOT coalesce(g.grp IN ('international', 'club'), false) AS INTEGER) AS unknown_competition
FROM tr LEFT JOIN competition_groups g ON tr.competition = g.competition
