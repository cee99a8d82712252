-- Lines delivered more than once with identical text.
WITH g AS (
  SELECT match_id, unique_id, match_date, venue, city, state, neutral_site, indoor, team_1_id, team_1_name, team_1_abbreviation, team_1_home_away, team_1_score, team_1_winner, team_2_id, team_2_name, team_2_abbreviation, team_2_home_away, team_2_score, team_2_winner, competition, season, count(*) AS copies,
         arg_min(source_file, (arrived_at, source_file, line_no)) AS first_file,
         arg_min(line_no, (arrived_at, source_file, line_no)) AS first_line
  FROM match_feed GROUP BY ALL)
SELECT first_file, first_line, unique_id, copies FROM g WHERE copies >= 2
