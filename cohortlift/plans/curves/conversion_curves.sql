-- The primary and the secondary conversion curves.
WITH members AS (
    SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, metric, window_days, days_to_first_success AS event_day
    FROM $first_success
)
FROM $member_curves
