WITH days AS (SELECT list(DISTINCT effectdate ORDER BY effectdate DESC) AS newest FROM offer_snapshots)
SELECT newest[1] AS newer_dt, newest[2] AS older_dt,
    sum(newer_rows)::BIGINT AS newer_rows, sum(older_rows)::BIGINT AS older_rows,
    count(*) FILTER (presence = 'BOTH') AS shared_keys, count(*) FILTER (presence = 'NEWER_ONLY') AS newer_only_keys,
    count(*) FILTER (presence = 'OLDER_ONLY') AS older_only_keys,
    CASE WHEN shared_keys = 0 THEN 'APPEND' WHEN newer_only_keys > 0 THEN 'SNAPSHOT' ELSE 'UNDECIDED' END AS verdict
FROM $snapshot_key_changes changes, days
GROUP BY newest
