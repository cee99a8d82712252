-- Competition names outside the vocabulary with their probable listed name.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1),
c AS (SELECT competition, count(*) AS matches FROM cur WHERE competition IS NOT NULL
      AND competition NOT IN (SELECT competition FROM competition_groups) GROUP BY competition),
n AS (SELECT lower(trim(competition)) AS k, min(competition) AS near_name FROM competition_groups GROUP BY 1)
SELECT c.competition, c.matches, n.near_name FROM c LEFT JOIN n ON lower(trim(c.competition)) = n.k
