-- Match keys scraped more than once.
SELECT unique_id, count(*) AS rows, count(DISTINCT scraped_at) AS versions,
       min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM match_results GROUP BY unique_id HAVING count(*) >= 2
