WITH credited AS (
    SELECT bowler, over_number
    FROM deliveries
    WHERE bowler IS NOT NULL AND is_wicket = 1 AND coalesce(lower(dismissal_kind), '')
        NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
), leaders AS (
    SELECT bowler, list(over_number) AS struck_in FROM credited GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 20
), cells AS (
    SELECT *, unnest((SELECT list_distinct(flatten(list(struck_in))) FROM leaders)) AS over_number FROM leaders
)
SELECT bowler, over_number, len([n FOR n IN struck_in IF n = over_number]) AS wickets
FROM cells
