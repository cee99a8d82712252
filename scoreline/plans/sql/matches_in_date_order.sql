-- Current matches numbered in kick-off order.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1)
SELECT unique_id, match_date, row_number() OVER (ORDER BY match_date ASC NULLS LAST, unique_id) AS position FROM cur
