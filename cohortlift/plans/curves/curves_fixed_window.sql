WITH members AS (
    SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, period, period AS window_days, wait_days AS event_day
    FROM $open_ended_successes s, (VALUES (30), (60), (90)) periods(period)
)
SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, window_days, day, client_cnt, success_cnt, rate FROM $member_curves
