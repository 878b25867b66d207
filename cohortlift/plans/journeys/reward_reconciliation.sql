WITH targeted AS (
    SELECT mne, tactic_id, clnt_no, count(*) FILTER (grp_role = 'treatment') AS treatments,
        min(first_success_dt) FILTER (grp_role = 'treatment') AS success_dt
    FROM $primary_successes s LEFT JOIN $arm_roles r USING (mne, tst_grp_cd)
    GROUP BY ALL
),
paid AS (
    SELECT mne, tactic_id, clnt_no, min(fulfillment_dt) AS first_paid_dt, count(*) AS payments,
        sum(fulfillment_amt) AS net
    FROM $fulfillment_extract
    GROUP BY ALL
)
SELECT mne, tactic_id, clnt_no,
    CASE
        WHEN treatments IS NULL THEN 'NOT_TARGETED'
        WHEN treatments = 0 THEN 'NOT_TREATED'
        WHEN success_dt IS NULL THEN 'NOT_CONVERTED'
        ELSE if(net > 0, 'PAID', 'UNPAID')
    END AS status,
    success_dt, first_paid_dt, (first_paid_dt - success_dt)::INT AS lag_days, coalesce(payments, 0) AS payment_cnt,
    coalesce(net, 0)::DECIMAL(38, 2) AS net_amt
FROM targeted FULL JOIN paid USING (mne, tactic_id, clnt_no)
WHERE clnt_no IS NOT NULL AND (success_dt IS NOT NULL OR payments > 0)
