-- Home advantage per competition group.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1),
h AS (SELECT competition,
             CASE WHEN team_1_home_away = 'home' THEN team_1_score ELSE team_2_score END AS hs,
             CASE WHEN team_1_home_away = 'home' THEN team_2_score ELSE team_1_score END AS aws
      FROM cur
      WHERE neutral_site = false AND team_1_score IS NOT NULL AND team_2_score IS NOT NULL
        AND NOT (team_1_score = 0 AND team_2_score = 0)
        AND ((team_1_home_away = 'home' AND team_2_home_away = 'away')
             OR (team_1_home_away = 'away' AND team_2_home_away = 'home')))
SELECT coalesce(g.grp, 'unknown') AS grp, count(*) AS matches, avg(hs) AS home_mean, avg(aws) AS away_mean,
       avg(CASE WHEN hs > aws THEN 1.0 ELSE 0.0 END) AS home_win_share
FROM h LEFT JOIN competition_groups g ON h.competition = g.competition GROUP BY 1
