WITH members AS (
    SELECT mne, cohort, coalesce(trim(tactic_cell_cd, ' '), 'UNKNOWN') AS channel, window_days,
        days_to_first_success AS event_day
    FROM $sided_successes
    WHERE is_test
)
FROM $member_curves
