WITH efforts AS (
    SELECT bowling_team = max(match_winner) AS won, count(*) FILTER (wide_runs = 0 AND noball_runs = 0) AS legal,
        sum(total_runs - bye_runs - legbye_runs - penalty_runs) AS cost
    FROM deliveries
    WHERE over_number BETWEEN 16 AND 20 AND bowling_team IS NOT NULL
    GROUP BY match_id, bowling_team
), bands AS (
    SELECT if(600 * cost < 929 * legal, 'below', 'at_or_above') AS economy_band, count(*) AS team_matches,
        100 * count(*) FILTER (won) / count(*) AS win_rate
    FROM efforts
    WHERE legal > 0
    GROUP BY 1
)
SELECT *, win_rate - (SELECT o.win_rate FROM bands o WHERE o.economy_band <> bands.economy_band) AS gap_points
FROM bands
