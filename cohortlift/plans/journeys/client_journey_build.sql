WITH messages(disposition_cd, touchpoint) AS (
    VALUES (1, 'EMAIL_SENT'), (2, 'EMAIL_OPEN'), (3, 'EMAIL_CLICK'), (4, 'EMAIL_UNSUB'), (5, 'EMAIL_BOUNCE'),
        (11, 'MOBILE_VIEW'), (12, 'MOBILE_CLICK'), (13, 'MOBILE_DISMISS'), (21, 'ONLINE_VIEW'), (22, 'ONLINE_CLICK')
),
touches AS (
    SELECT clnt_no, tactic_id, 'DECIDED' AS touchpoint, 0 AS rank, treatmt_strt_dt AS touch_dt FROM $prepare_assignments
    UNION
    SELECT clnt_no::VARCHAR, treatment_id, touchpoint, disposition_cd, disposition_dt_tm::DATE
    FROM feedback_master JOIN feedback_events USING (consumer_id_hashed, treatment_id)
    JOIN messages USING (disposition_cd)
    UNION
    SELECT clnt_id::VARCHAR, tactic_id, if(offr_sts_cd = 3, 'ACCEPTED', 'DECLINED'), 30 + offr_sts_cd, min(effectdate)
    FROM offer_snapshots WHERE offr_sts_cd IN (3, 4) GROUP BY ALL
    UNION
    SELECT clnt_no, tactic_id, 'CONVERTED', 40, first_success_dt FROM $primary_successes
    UNION
    SELECT clnt_no::VARCHAR, tactic_id, 'FULFILLED', 50, addnl_data_dt FROM fulfillments
)
SELECT clnt_no, (row_number() OVER journey)::INT AS step, substr(tactic_id, 8, 3) AS mne, tactic_id, touchpoint,
    touch_dt, (touch_dt - lag(touch_dt) OVER journey)::INT AS days_since_prev
FROM touches SEMI JOIN $prepare_assignments targeted USING (clnt_no, tactic_id)
WHERE touch_dt IS NOT NULL
WINDOW journey AS (PARTITION BY clnt_no ORDER BY touch_dt, rank, tactic_id)
