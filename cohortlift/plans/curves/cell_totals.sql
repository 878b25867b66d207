SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, count(*) AS client_cnt,
    coalesce(quantile_disc(window_days, 0.5), 90) AS window_days
FROM $measured_assignments
WHERE cohort || tst_grp_cd || rpt_grp_cd IS NOT NULL
GROUP BY ALL
