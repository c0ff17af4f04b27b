SELECT season, batsman, sum(batsman_runs)::BIGINT AS total_runs
FROM deliveries
GROUP BY season, batsman
QUALIFY row_number() OVER (PARTITION BY season ORDER BY sum(batsman_runs) DESC, batsman NULLS LAST) = 1
