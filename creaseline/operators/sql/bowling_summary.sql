SELECT bowler, count(DISTINCT match_id) AS matches, count(*) FILTER (wide_runs = 0 AND noball_runs = 0) AS legal_balls,
    sum(total_runs - bye_runs - legbye_runs - penalty_runs)::BIGINT AS runs_conceded,
    count(*) FILTER (is_wicket = 1 AND coalesce(lower(dismissal_kind), '')
        NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')) AS wickets,
    count(*) FILTER (wide_runs = 0 AND noball_runs = 0 AND total_runs = 0) AS dot_balls,
    legal_balls / 6 AS overs, runs_conceded / nullif(overs, 0) AS economy,
    runs_conceded / nullif(wickets, 0) AS average, legal_balls / nullif(wickets, 0) AS strike_rate,
    100 * dot_balls / nullif(legal_balls, 0) AS dot_ball_pct
FROM deliveries
WHERE bowler IS NOT NULL
GROUP BY bowler
