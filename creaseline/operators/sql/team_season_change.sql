WITH record AS (
    SELECT team, season, count(*) AS matches, count(*) FILTER (team = winner) AS wins
    FROM (SELECT unnest([team1, team2]) AS team, season, winner FROM cricket_matches)
    GROUP BY ALL
), with_bat AS (
    SELECT batting_team AS team, season,
        6 * sum(total_runs) / nullif(count(*) FILTER (wide_runs = 0 AND noball_runs = 0), 0) AS runs_per_over
    FROM deliveries
    GROUP BY ALL
), with_ball AS (
    SELECT bowling_team AS team, season, count(*) FILTER (
        is_wicket = 1
        AND coalesce(dismissal_kind, '') NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
    ) AS taken
    FROM deliveries
    GROUP BY ALL
), rates AS (
    SELECT team, season, matches, wins, 100 * wins / matches AS win_pct, runs_per_over,
        taken / matches AS wickets_per_match
    FROM record LEFT JOIN with_bat USING (team, season) LEFT JOIN with_ball USING (team, season)
)
SELECT *, win_pct - lag(win_pct) OVER history AS win_pct_yoy,
    runs_per_over - lag(runs_per_over) OVER history AS rpo_yoy,
    wickets_per_match - lag(wickets_per_match) OVER history AS wickets_yoy
FROM rates
WINDOW history AS (PARTITION BY team ORDER BY season NULLS FIRST)
