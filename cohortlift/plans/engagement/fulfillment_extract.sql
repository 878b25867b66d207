SELECT DISTINCT mne, tactic_id, clnt_no::VARCHAR AS clnt_no, 1 AS fulfillment_flag,
    addnl_data_dt AS fulfillment_dt, amt AS fulfillment_amt
FROM fulfillments JOIN $measured_campaigns c ON ends_with(substr(tactic_id, 5), mne)
WHERE left(tactic_id, 4) IN ('2025', '2026')
