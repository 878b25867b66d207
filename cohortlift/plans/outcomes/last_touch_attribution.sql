WITH claims AS (
    SELECT o.metric_name, o.clnt_no, o.success_dt, list(DISTINCT a.mne) AS claimants,
        first(a.mne ORDER BY a.treatmt_strt_dt DESC, a.mne) AS last_touch
    FROM $prepare_assignments a
    JOIN $measured_campaigns c ON c.mne = a.mne
    JOIN $arm_roles r ON r.mne = a.mne AND r.tst_grp_cd = a.tst_grp_cd AND r.grp_role = 'treatment'
    JOIN $curated_outcomes_build o
        ON o.metric_name = c.primary_metric AND o.clnt_no = a.clnt_no
        AND o.success_dt BETWEEN a.treatmt_strt_dt AND a.treatmt_end_dt
    GROUP BY ALL
)
SELECT mne, metric_name, count(*) AS claimed_outcomes, count(*) FILTER (len(claimants) = 1) AS sole_outcomes,
    count(*) FILTER (mne = last_touch) AS last_touch_outcomes, sum(1 / len(claimants)) AS split_credit
FROM (SELECT *, unnest(claimants) AS mne FROM claims)
GROUP BY ALL
