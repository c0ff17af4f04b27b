SELECT match_id, inning, over_number, bowler,
    if(bowler IS NULL, NULL, first(batsman ORDER BY scored DESC, batsman NULLS LAST)) AS batsman,
    sum(cost)::BIGINT AS runs_conceded
FROM (
    SELECT match_id, inning, over_number, bowler, batsman, sum(batsman_runs) AS scored,
        sum(total_runs - bye_runs - legbye_runs - penalty_runs) AS cost
    FROM deliveries
    GROUP BY ALL
)
GROUP BY match_id, inning, over_number, bowler
ORDER BY runs_conceded DESC, match_id, inning, over_number, bowler NULLS LAST
LIMIT 30
