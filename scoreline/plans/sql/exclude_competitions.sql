-- The scrape without competitions of the excluded group (exact names; null kept).
SELECT * FROM match_results
WHERE competition IS NULL
   OR competition NOT IN (SELECT competition FROM competition_groups WHERE grp = 'excluded')
