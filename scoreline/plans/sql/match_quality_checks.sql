-- Data rules broken by each current match.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1),
r AS (
  SELECT unique_id, 'nil_draw' AS rule FROM cur WHERE team_1_score = 0 AND team_2_score = 0
  UNION ALL SELECT unique_id, 'missing_score' FROM cur WHERE team_1_score IS NULL OR team_2_score IS NULL
  UNION ALL SELECT unique_id, 'winner_mismatch' FROM cur WHERE team_1_score IS NOT NULL AND team_2_score IS NOT NULL
    AND (team_1_winner IS DISTINCT FROM (team_1_score > team_2_score) OR team_2_winner IS DISTINCT FROM (team_2_score > team_1_score))
  UNION ALL SELECT unique_id, 'self_match' FROM cur WHERE team_1_id = team_2_id
  UNION ALL SELECT unique_id, 'missing_team' FROM cur WHERE team_1_id IS NULL OR team_2_id IS NULL
  UNION ALL SELECT unique_id, 'missing_date' FROM cur WHERE match_date IS NULL
  UNION ALL SELECT unique_id, 'home_away_unknown' FROM cur
    WHERE NOT coalesce(team_1_home_away IN ('home', 'away'), false) OR NOT coalesce(team_2_home_away IN ('home', 'away'), false)
  UNION ALL SELECT unique_id, 'season_mismatch' FROM cur WHERE match_date IS NOT NULL
    AND (season IS NULL OR season NOT IN (year(match_date AT TIME ZONE 'UTC'), year(match_date AT TIME ZONE 'UTC') - 1)))
SELECT * FROM r
