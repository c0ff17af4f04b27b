SELECT batsman, count(*) AS innings,
    100 * count(*) FILTER (score BETWEEN 0 AND 10) / innings AS pct_0_10,
    100 * count(*) FILTER (score BETWEEN 11 AND 30) / innings AS pct_11_30,
    100 * count(*) FILTER (score BETWEEN 31 AND 50) / innings AS pct_31_50,
    100 * count(*) FILTER (score BETWEEN 51 AND 99) / innings AS pct_50_99,
    100 * count(*) FILTER (score < 0 OR score >= 100) / innings AS pct_100_plus
FROM (SELECT batsman, sum(batsman_runs) AS score FROM deliveries GROUP BY batsman, match_id, inning)
WHERE batsman IS NOT NULL
GROUP BY batsman
HAVING innings >= 30
