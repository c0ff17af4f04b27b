WITH seasons AS (
    SELECT season, count(*) AS matches,
        100 * count(*) FILTER (lower(toss_decision) = 'field') / count(*) AS field_first_pct
    FROM cricket_matches
    GROUP BY season
), changes AS (
    SELECT *, if(season IS NULL, NULL, field_first_pct - lag(field_first_pct) OVER (ORDER BY season NULLS LAST))
        AS pct_change
    FROM seasons
)
SELECT *, pct_change IS NOT NULL AND row_number() OVER (ORDER BY pct_change DESC NULLS LAST, season) = 1
    AS is_inflection
FROM changes
