WITH spenders AS (
    SELECT a.*, grp_role, count(amt1) AS transactions, coalesce(sum(amt1), 0) AS spent
    FROM $measured_assignments a
    JOIN $arm_roles r ON r.mne = a.mne AND r.tst_grp_cd = a.tst_grp_cd
    LEFT JOIN $metric_card_usage u ON u.clnt_no = a.clnt_no AND success_dt BETWEEN treatmt_strt_dt AND treatmt_end_dt
    GROUP BY ALL
),
totals AS (
    SELECT mne, grp_role, count(*) AS client_cnt, sum(transactions)::BIGINT AS txn_cnt, sum(spent) AS spend,
        avg(spent::DOUBLE) AS mean_spend, stddev_samp(spent::DOUBLE) AS sd_spend
    FROM spenders
    GROUP BY ALL
)
SELECT t.*, t.mean_spend - c.mean_spend AS spend_lift
FROM totals t LEFT JOIN totals c ON c.mne = t.mne AND c.grp_role = 'control' AND t.grp_role = 'treatment'
