WITH spreads AS (
    SELECT batsman, var_samp(score) AS spread
    FROM (SELECT batsman, sum(batsman_runs) AS score FROM deliveries GROUP BY batsman, match_id, inning)
    GROUP BY batsman
    HAVING count(*) >= 2
), tenures AS (
    SELECT batsman, if(count(DISTINCT season) > 5, 'long', 'short') AS tenure FROM deliveries GROUP BY batsman
), bands AS (
    SELECT tenure, count(*) AS batsmen, avg(spread) AS mean_variance
    FROM spreads JOIN tenures USING (batsman)
    GROUP BY tenure
)
SELECT *, 100 * (mean_variance / (SELECT nullif(mean_variance, 0) FROM bands WHERE tenure = 'short') - 1)
    AS pct_above_short
FROM bands
