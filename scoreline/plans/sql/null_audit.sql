-- Missing values per column of the scrape.
SELECT 'match_id' AS column_name, count(*) - count(match_id) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'unique_id' AS column_name, count(*) - count(unique_id) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'match_date' AS column_name, count(*) - count(match_date) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'venue' AS column_name, count(*) - count(venue) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'city' AS column_name, count(*) - count(city) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'state' AS column_name, count(*) - count(state) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'neutral_site' AS column_name, count(*) - count(neutral_site) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'indoor' AS column_name, count(*) - count(indoor) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'team_1_id' AS column_name, count(*) - count(team_1_id) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'team_1_name' AS column_name, count(*) - count(team_1_name) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'team_1_abbreviation' AS column_name, count(*) - count(team_1_abbreviation) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'team_1_home_away' AS column_name, count(*) - count(team_1_home_away) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'team_1_score' AS column_name, count(*) - count(team_1_score) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'team_1_winner' AS column_name, count(*) - count(team_1_winner) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'team_2_id' AS column_name, count(*) - count(team_2_id) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'team_2_name' AS column_name, count(*) - count(team_2_name) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'team_2_abbreviation' AS column_name, count(*) - count(team_2_abbreviation) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'team_2_home_away' AS column_name, count(*) - count(team_2_home_away) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'team_2_score' AS column_name, count(*) - count(team_2_score) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'team_2_winner' AS column_name, count(*) - count(team_2_winner) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'competition' AS column_name, count(*) - count(competition) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'season' AS column_name, count(*) - count(season) AS null_count, count(*) AS rows FROM match_results
UNION ALL
SELECT 'scraped_at' AS column_name, count(*) - count(scraped_at) AS null_count, count(*) AS rows FROM match_results
