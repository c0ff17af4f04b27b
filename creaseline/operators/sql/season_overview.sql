WITH scoped AS (
    FROM deliveries WHERE season <> 'All' UNION ALL SELECT * REPLACE ('All' AS season) FROM deliveries
), fixtures AS (
    SELECT season, count(*) AS listed FROM cricket_matches WHERE season <> 'All' GROUP BY season
    UNION ALL
    SELECT 'All', count(*) FROM cricket_matches
), play AS (
    SELECT season, sum(total_runs) AS runs, count(*) FILTER (batsman_runs = 6) AS hits,
        count(*) FILTER (is_wicket = 1) AS wickets, count(DISTINCT match_id) AS scored,
        sum(if(batsman_runs IN (4, 6), batsman_runs, 0)) AS boundary_runs
    FROM scoped
    GROUP BY season
), best AS (
    SELECT season, max(score) AS top_score
    FROM (SELECT season, match_id, inning, batting_team, sum(total_runs) AS score FROM scoped GROUP BY ALL)
    WHERE batting_team IS NOT NULL
    GROUP BY season
)
SELECT season, coalesce(listed, 0) AS matches, coalesce(runs, 0)::BIGINT AS total_runs, coalesce(hits, 0) AS sixes,
    coalesce(top_score, 0)::BIGINT AS highest_score, runs / scored AS avg_runs_per_match,
    wickets / scored AS avg_wickets_per_match, 100 * boundary_runs / nullif(runs, 0) AS boundary_pct
FROM play LEFT JOIN best USING (season) FULL JOIN fixtures USING (season)
