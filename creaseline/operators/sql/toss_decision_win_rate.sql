SELECT toss_winner AS team, toss_decision, count(*) AS tosses_won, count(*) FILTER (winner = toss_winner) AS wins,
    100 * wins / tosses_won AS win_rate
FROM cricket_matches
WHERE toss_winner IS NOT NULL AND toss_decision IS NOT NULL
GROUP BY toss_winner, toss_decision
