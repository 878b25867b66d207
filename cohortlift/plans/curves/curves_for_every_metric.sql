WITH members AS (
    SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, metric_name, window_days, event_day FROM $every_metric_successes
)
FROM $member_curves
