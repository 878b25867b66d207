WITH loaded AS (
    SELECT 'card_acquisition' AS metric_name, clnt_no, iss_dt AS success_dt, captr_dt AS load_dt FROM $issued_cards
    UNION ALL SELECT 'card_activation', clnt_no, actv_dt, captr_dt FROM $issued_cards
    UNION ALL SELECT 'card_usage', clnt_no, txn_dt, snap_dt FROM $debit_transactions
    UNION ALL SELECT 'wallet_provisioning', clnt_no, success_dt, success_dt FROM $metric_wallet_provisioning
),
numbered AS (SELECT *, least(greatest(load_dt - DATE '2026-03-27', 1), 4)::INT AS run FROM loaded)
SELECT metric_name, clnt_no, success_dt, count(*) AS outcome_cnt, min(run) AS first_run, max(run) AS last_run
FROM numbered
WHERE clnt_no IS NOT NULL AND success_dt IS NOT NULL
GROUP BY ALL
