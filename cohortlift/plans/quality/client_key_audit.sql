WITH numbers AS (
    SELECT 'cards' AS found_in, clnt_no AS number FROM cards
    UNION ALL SELECT 'card_txns', substr(clnt_crd_no, 7, 9) FROM card_txns
    UNION ALL SELECT 'auth_log', substr(clnt_crd_no, 7, 9) FROM auth_log
    UNION ALL SELECT 'feedback_master', clnt_no::VARCHAR FROM feedback_master
    UNION ALL SELECT 'fulfillments', clnt_no::VARCHAR FROM fulfillments
    UNION ALL SELECT 'offer_snapshots', clnt_id::VARCHAR FROM offer_snapshots
),
keyed AS (SELECT found_in, nullif(regexp_replace(trim(number, ' '), '^0+(.)', '\1', 's'), '') AS client FROM numbers),
sources(source_table) AS (
    VALUES ('cards'), ('card_txns'), ('auth_log'), ('feedback_master'), ('fulfillments'), ('offer_snapshots')
)
SELECT source_table, count(found_in) AS row_cnt, row_cnt - count(client) AS null_key_rows,
    count(*) FILTER (regexp_matches(client, '[^0-9]')) AS non_digit_rows, count(DISTINCT client) AS distinct_keys,
    count(DISTINCT clnt_no) AS matched_keys, count(clnt_no) AS matched_rows
FROM sources
LEFT JOIN keyed ON found_in = source_table
LEFT JOIN (SELECT DISTINCT clnt_no FROM $keyed_decisions) targeted ON clnt_no = client
GROUP BY source_table
