WITH purchases AS (
    FROM $keyed_transactions
    WHERE srvc_cd IN (14, 36) AND amt1 > 100 AND (txn_tp = 10 AND msg_tp = '0210' OR txn_tp = 12 AND msg_tp = '0220')
),
members AS (
    SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, 'large_purchase' AS metric, window_days, event_day
    FROM (
        SELECT a.*, min(txn_dt - treatmt_strt_dt) AS event_day
        FROM $measured_assignments a
        LEFT JOIN purchases p ON p.clnt_no = a.clnt_no AND txn_dt BETWEEN treatmt_strt_dt AND treatmt_end_dt
        GROUP BY ALL
    )
)
FROM $member_curves
