-- The improved model's encoded feature table (slot history, 0-0 matches dropped).
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1), nz AS (SELECT * FROM cur WHERE NOT (team_1_score IS NOT DISTINCT FROM 0 AND team_2_score IS NOT DISTINCT FROM 0)), tr AS (SELECT unique_id, match_date, neutral_site, competition, season, 1 AS side, team_1_id AS id, team_1_home_away AS home_away, team_1_score AS score, team_2_score AS score_opposition FROM nz UNION ALL SELECT unique_id, match_date, neutral_site, competition, season, 2, team_2_id, team_2_home_away, team_2_score, team_1_score FROM nz), med AS (SELECT median(s::DOUBLE) AS m FROM (SELECT team_1_score AS s FROM nz UNION ALL SELECT team_2_score FROM nz)),
h AS (SELECT *,
        CASE WHEN id IS NOT NULL AND count(score) OVER a = 5 THEN avg(score) OVER a END AS rolling_score,
        CASE WHEN id IS NOT NULL AND count(score_opposition) OVER a = 5 THEN avg(score_opposition) OVER a END
          AS rolling_score_against,
        CASE WHEN id IS NOT NULL THEN lag(score) OVER b END AS prev_score,
        CASE WHEN id IS NOT NULL THEN lag(score_opposition) OVER b END AS prev_score_against,
        CASE WHEN id IS NOT NULL THEN lag(CASE WHEN score > score_opposition THEN 'win' WHEN score = score_opposition THEN 'draw' WHEN score < score_opposition THEN 'loss' END) OVER b END AS prev_result
      FROM tr WINDOW a AS (PARTITION BY side, id ORDER BY match_date ASC NULLS LAST, unique_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), b AS (PARTITION BY side, id ORDER BY match_date ASC NULLS LAST, unique_id)),
o AS (SELECT x.*, y.rolling_score AS rolling_score_opposition, y.rolling_score_against AS rolling_score_against_opposition,
             y.prev_score AS prev_score_opposition, y.prev_score_against AS prev_score_against_opposition,
             y.prev_result AS prev_result_opposition
      FROM h x JOIN h y ON x.unique_id = y.unique_id AND x.side <> y.side)
SELECT o.unique_id, o.side, o.neutral_site::DOUBLE AS neutral_site, o.season::DOUBLE AS season,
       coalesce(o.home_away = 'home', false)::DOUBLE AS home,
       coalesce(o.rolling_score, m) AS rolling_score, coalesce(o.rolling_score_against, m) AS rolling_score_against, coalesce(o.prev_score, m) AS prev_score, coalesce(o.prev_score_against, m) AS prev_score_against,
       coalesce(o.rolling_score_opposition, m) AS rolling_score_opposition, coalesce(o.rolling_score_against_opposition, m) AS rolling_score_against_opposition, coalesce(o.prev_score_opposition, m) AS prev_score_opposition, coalesce(o.prev_score_against_opposition, m) AS prev_score_against_opposition,
       coalesce(g.grp = 'international', false)::INTEGER::DOUBLE AS international_competition,
       coalesce(g.grp = 'club', false)::INTEGER::DOUBLE AS club_competition,
       (NOT coalesce(g.grp IN ('international', 'club'), false))::INTEGER::DOUBLE AS unknown_competition,
       (coalesce(o.prev_result, 'Unknown') = 'Unknown')::INTEGER AS prev_result_Unknown, (coalesce(o.prev_result, 'Unknown') = 'draw')::INTEGER AS prev_result_draw, (coalesce(o.prev_result, 'Unknown') = 'loss')::INTEGER AS prev_result_loss, (coalesce(o.prev_result, 'Unknown') = 'win')::INTEGER AS prev_result_win, (coalesce(o.prev_result_opposition, 'Unknown') = 'Unknown')::INTEGER AS prev_result_opposition_Unknown, (coalesce(o.prev_result_opposition, 'Unknown') = 'draw')::INTEGER AS prev_result_opposition_draw, (coalesce(o.prev_result_opposition, 'Unknown') = 'loss')::INTEGER AS prev_result_opposition_loss, (coalesce(o.prev_result_opposition, 'Unknown') = 'win')::INTEGER AS prev_result_opposition_win,
       o.score
FROM o CROSS JOIN med LEFT JOIN competition_groups g ON o.competition = g.competition
WHERE coalesce(g.grp, '') <> 'excluded'
