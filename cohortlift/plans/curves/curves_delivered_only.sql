WITH members AS (
    SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, window_days, days_to_first_success AS event_day
    FROM $primary_successes s
    JOIN $email_success_extract e ON e.clnt_no::VARCHAR = s.clnt_no AND e.treatment_id = s.tactic_id
    WHERE contains(tactic_cell_cd, 'EM') AND email_sent = 1 AND email_hardbounce = 0
)
FROM $member_curves
