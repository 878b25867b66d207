SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, metric, days_to_first_success AS day, count(*) AS success_cnt
FROM $first_success
WHERE success_flag = 1 AND cohort || tst_grp_cd || rpt_grp_cd IS NOT NULL
GROUP BY ALL
