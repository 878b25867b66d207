SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, metric, day,
    CASE WHEN o.rate IS NULL THEN 'ADDED' WHEN n.rate IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS difference,
    o.window_days AS old_window_days, n.window_days AS new_window_days,
    o.client_cnt AS old_client_cnt, n.client_cnt AS new_client_cnt,
    o.success_cnt AS old_success_cnt, n.success_cnt AS new_success_cnt, o.rate AS old_rate, n.rate AS new_rate
FROM (FROM $previous_run_curves WHERE metric = 'PRIMARY') o
FULL JOIN $conversion_curve_primary n USING (mne, cohort, tst_grp_cd, rpt_grp_cd, metric, day)
WHERE o.window_days IS DISTINCT FROM n.window_days OR o.client_cnt <> n.client_cnt OR o.success_cnt <> n.success_cnt
