WITH knocks AS (
    SELECT batsman, sum(batsman_runs) AS score, count(*) FILTER (wide_runs = 0) AS faced
    FROM deliveries
    GROUP BY batsman, match_id, inning
), main_team AS (
    SELECT batsman, batting_team
    FROM deliveries
    WHERE batting_team IS NOT NULL
    GROUP BY batsman, batting_team
    QUALIFY row_number() OVER (PARTITION BY batsman ORDER BY sum(batsman_runs) DESC, batting_team) = 1
)
SELECT k.batsman, count(*) AS innings, avg(score) AS avg_runs, stddev_pop(score) AS stddev_runs,
    avg(score) / nullif(stddev_pop(score), 0) AS consistency_index,
    avg(score) / nullif(stddev_samp(score), 0) AS sample_consistency_index,
    100 * sum(score) / nullif(sum(faced), 0) AS strike_rate,
    any_value(t.batting_team) AS primary_team
FROM knocks k LEFT JOIN main_team t ON k.batsman IS NOT DISTINCT FROM t.batsman
GROUP BY k.batsman
HAVING count(*) >= 50
