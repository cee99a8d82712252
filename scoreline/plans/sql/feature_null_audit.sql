-- Missing values of the 16 model features before and after filling.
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
      FROM h x JOIN h y ON x.unique_id = y.unique_id AND x.side <> y.side),
u AS (SELECT o.*, m, coalesce(o.home_away = 'home', false) AS home,
        coalesce(g.grp = 'international', false)::INTEGER AS international_competition,
        coalesce(g.grp = 'club', false)::INTEGER AS club_competition,
        (NOT coalesce(g.grp IN ('international', 'club'), false))::INTEGER AS unknown_competition
      FROM o CROSS JOIN med LEFT JOIN competition_groups g ON o.competition = g.competition
      WHERE coalesce(g.grp, '') <> 'excluded')
SELECT 'neutral_site' AS feature, count(*) FILTER (WHERE neutral_site IS NULL) AS before, count(*) FILTER (WHERE neutral_site IS NULL) AS after FROM u
UNION ALL
SELECT 'season' AS feature, count(*) FILTER (WHERE season IS NULL) AS before, count(*) FILTER (WHERE season IS NULL) AS after FROM u
UNION ALL
SELECT 'home' AS feature, count(*) FILTER (WHERE home IS NULL) AS before, count(*) FILTER (WHERE home IS NULL) AS after FROM u
UNION ALL
SELECT 'rolling_score' AS feature, count(*) FILTER (WHERE rolling_score IS NULL) AS before, count(*) FILTER (WHERE coalesce(rolling_score, m) IS NULL) AS after FROM u
UNION ALL
SELECT 'rolling_score_against' AS feature, count(*) FILTER (WHERE rolling_score_against IS NULL) AS before, count(*) FILTER (WHERE coalesce(rolling_score_against, m) IS NULL) AS after FROM u
UNION ALL
SELECT 'prev_score' AS feature, count(*) FILTER (WHERE prev_score IS NULL) AS before, count(*) FILTER (WHERE coalesce(prev_score, m) IS NULL) AS after FROM u
UNION ALL
SELECT 'prev_score_against' AS feature, count(*) FILTER (WHERE prev_score_against IS NULL) AS before, count(*) FILTER (WHERE coalesce(prev_score_against, m) IS NULL) AS after FROM u
UNION ALL
SELECT 'prev_result' AS feature, count(*) FILTER (WHERE prev_result IS NULL) AS before, count(*) FILTER (WHERE coalesce(prev_result, 'Unknown') IS NULL) AS after FROM u
UNION ALL
SELECT 'rolling_score_opposition' AS feature, count(*) FILTER (WHERE rolling_score_opposition IS NULL) AS before, count(*) FILTER (WHERE coalesce(rolling_score_opposition, m) IS NULL) AS after FROM u
UNION ALL
SELECT 'rolling_score_against_opposition' AS feature, count(*) FILTER (WHERE rolling_score_against_opposition IS NULL) AS before, count(*) FILTER (WHERE coalesce(rolling_score_against_opposition, m) IS NULL) AS after FROM u
UNION ALL
SELECT 'prev_score_opposition' AS feature, count(*) FILTER (WHERE prev_score_opposition IS NULL) AS before, count(*) FILTER (WHERE coalesce(prev_score_opposition, m) IS NULL) AS after FROM u
UNION ALL
SELECT 'prev_score_against_opposition' AS feature, count(*) FILTER (WHERE prev_score_against_opposition IS NULL) AS before, count(*) FILTER (WHERE coalesce(prev_score_against_opposition, m) IS NULL) AS after FROM u
UNION ALL
SELECT 'prev_result_opposition' AS feature, count(*) FILTER (WHERE prev_result_opposition IS NULL) AS before, count(*) FILTER (WHERE coalesce(prev_result_opposition, 'Unknown') IS NULL) AS after FROM u
UNION ALL
SELECT 'international_competition' AS feature, count(*) FILTER (WHERE international_competition IS NULL) AS before, count(*) FILTER (WHERE international_competition IS NULL) AS after FROM u
UNION ALL
SELECT 'club_competition' AS feature, count(*) FILTER (WHERE club_competition IS NULL) AS before, count(*) FILTER (WHERE club_competition IS NULL) AS after FROM u
UNION ALL
SELECT 'unknown_competition' AS feature, count(*) FILTER (WHERE unknown_competition IS NULL) AS before, count(*) FILTER (WHERE unknown_competition IS NULL) AS after FROM u
