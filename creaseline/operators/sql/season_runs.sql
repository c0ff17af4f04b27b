SELECT batsman, season, sum(batsman_runs)::BIGINT AS runs
FROM deliveries
GROUP BY ALL
