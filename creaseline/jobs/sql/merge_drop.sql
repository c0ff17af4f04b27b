WITH seen AS (
    SELECT 'cricket_matches' AS table_name, 'updated' AS if_both, match_id, false AS dropped FROM cricket_matches
    UNION SELECT 'cricket_matches', 'updated', id, true FROM raw_matches
    UNION SELECT 'deliveries', 'replaced', match_id, false FROM deliveries
    UNION SELECT 'deliveries', 'replaced', id, true FROM raw_deliveries
), actions AS (
    SELECT table_name, CASE WHEN count(*) = 2 THEN if_both WHEN bool_or(dropped) THEN 'inserted' ELSE 'kept' END
        AS merge_action
    FROM seen
    WHERE match_id IS NOT NULL
    GROUP BY table_name, if_both, match_id
)
SELECT table_name, merge_action, count(*) AS matches
FROM actions
GROUP BY ALL
