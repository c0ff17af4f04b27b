SELECT venue, count(*) AS venue_matches, avg(score) AS venue_avg_score
FROM cricket_matches
LEFT JOIN (SELECT match_id, sum(total_runs) AS score FROM deliveries WHERE inning = 1 GROUP BY ALL) USING (match_id)
WHERE venue IS NOT NULL
GROUP BY venue
