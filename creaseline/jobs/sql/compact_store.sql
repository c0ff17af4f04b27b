SELECT 'cricket_matches' AS table_name, count(*) AS row_count, count(DISTINCT match_id) AS matches FROM cricket_matches
UNION ALL
SELECT 'deliveries', count(*), count(DISTINCT match_id) FROM deliveries
