SELECT batsman, (10 * floor(score / 10))::BIGINT AS bin_start, count(*) AS innings
FROM (SELECT batsman, sum(batsman_runs) AS score FROM deliveries GROUP BY batsman, match_id, inning)
WHERE batsman IS NOT NULL
GROUP BY ALL
