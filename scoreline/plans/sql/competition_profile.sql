-- Profile of each competition name as scraped.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1),
s AS (SELECT competition, count(*) AS matches,
             count(*) FILTER (WHERE team_1_score = 0 AND team_2_score = 0) AS nil_draws,
             count(*) FILTER (WHERE team_1_score IS NULL OR team_2_score IS NULL) AS missing_scores,
             count(*) FILTER (WHERE team_1_score = team_2_score AND team_1_score <> 0) AS draws,
             avg(team_1_score + team_2_score) AS mean_total
      FROM cur GROUP BY competition),
t AS (SELECT competition, count(DISTINCT id) AS teams FROM
        (SELECT competition, team_1_id AS id FROM cur UNION ALL SELECT competition, team_2_id FROM cur)
      GROUP BY competition)
SELECT s.competition, coalesce(g.grp, 'unknown') AS grp, matches, nil_draws, missing_scores, draws, mean_total, teams
FROM s JOIN t ON s.competition IS NOT DISTINCT FROM t.competition
LEFT JOIN competition_groups g ON s.competition = g.competition
