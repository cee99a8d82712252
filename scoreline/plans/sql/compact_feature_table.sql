-- The compact model's eight-feature table (slot history, 0-0 matches kept).
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1), tr AS (SELECT unique_id, match_date, neutral_site, competition, season, 1 AS side, team_1_id AS id, team_1_home_away AS home_away, team_1_score AS score, team_2_score AS score_opposition FROM cur UNION ALL SELECT unique_id, match_date, neutral_site, competition, season, 2, team_2_id, team_2_home_away, team_2_score, team_1_score FROM cur), med AS (SELECT median(s::DOUBLE) AS m FROM (SELECT team_1_score AS s FROM cur UNION ALL SELECT team_2_score FROM cur)),
h AS (SELECT *,
        CASE WHEN id IS NOT NULL AND count(score) OVER a = 5 THEN avg(score) OVER a END AS rolling_score,
        CASE WHEN id IS NOT NULL AND count(score_opposition) OVER a = 5 THEN avg(score_opposition) OVER a END
          AS rolling_conceded
      FROM tr WINDOW a AS (PARTITION BY side, id ORDER BY match_date ASC NULLS LAST, unique_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
o AS (SELECT x.*, y.rolling_conceded AS rolling_conceded_opposition
      FROM h x JOIN h y ON x.unique_id = y.unique_id AND x.side <> y.side)
SELECT o.unique_id, o.side,
       coalesce(o.neutral_site::DOUBLE, m) AS neutral_site, coalesce(o.season::DOUBLE, m) AS season,
       coalesce(o.home_away = 'home', false)::DOUBLE AS home,
       coalesce(o.rolling_score, m) AS rolling_score,
       coalesce(o.rolling_conceded_opposition, m) AS rolling_conceded_opposition,
       coalesce(g.grp = 'international', false)::INTEGER::DOUBLE AS international_competition,
       coalesce(g.grp = 'club', false)::INTEGER::DOUBLE AS club_competition,
       (NOT coalesce(g.grp IN ('international', 'club'), false))::INTEGER::DOUBLE AS unknown_competition,
       o.score
FROM o CROSS JOIN med LEFT JOIN competition_groups g ON o.competition = g.competition
WHERE coalesce(g.grp, '') <> 'excluded'
