-- Exact-name group flags of each current match.
WITH cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY scraped_at DESC) AS _rn FROM match_results) WHERE _rn = 1)
SELECT c.unique_id, c.competition,
       CAST(coalesce(g.grp = 'international', false) AS INTEGER) AS international_competition,
       CAST(coalesce(g.grp = 'club', false) AS INTEGER) AS club_competition,
       CAST(NOT coalesce(g.grp IN ('international', 'club'), false) AS INTEGER) AS unknown_competition
FROM cur c LEFT JOIN competition_groups g ON c.competition = g.competition
