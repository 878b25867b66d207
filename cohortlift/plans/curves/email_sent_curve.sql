WITH members AS (
    SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, 'EMAIL_SENT' AS metric, window_days,
        email_sent_dt - treatmt_strt_dt AS event_day
    FROM $emailed_assignments
    WHERE contains(tactic_cell_cd, 'EM') AND mne IN (SELECT substr(treatment_id, 8, 3) FROM $email_engagement)
)
FROM $member_curves
