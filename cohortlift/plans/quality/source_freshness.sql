WITH loaded AS (
    SELECT 'assignments' AS source_table, evnt_strt_dt AS load_dt, treatmt_strt_dt AS event_dt FROM assignments
    UNION ALL SELECT 'cards', captr_dt, greatest(iss_dt, actv_dt) FROM cards
    UNION ALL SELECT 'card_txns', snap_dt, txn_dt FROM card_txns
),
calendar AS (
    SELECT source_table, unnest(generate_series(min(load_dt), max(load_dt), INTERVAL 1 DAY))::DATE AS load_dt
    FROM loaded
    GROUP BY source_table
)
SELECT c.source_table, c.load_dt, count(l.load_dt) AS row_cnt, count(l.load_dt) - count(event_dt) AS undated_rows,
    count(*) FILTER (l.load_dt - event_dt > 7) AS late_rows,
    min(event_dt) AS min_event_dt, max(event_dt) AS max_event_dt
FROM calendar c LEFT JOIN loaded l ON l.source_table = c.source_table AND l.load_dt = c.load_dt
GROUP BY ALL
