WITH members AS (
    SELECT mne, tactic_id, tst_grp_cd, window_days, days_to_first_success AS event_day FROM $primary_successes
)
FROM $member_curves
