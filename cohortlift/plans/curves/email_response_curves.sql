WITH members AS (
    SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, unnest(['EMAIL_OPEN', 'EMAIL_CLICK', 'EMAIL_UNSUB']) AS metric,
        window_days, unnest([email_opened_dt, email_clicked_dt, email_unsubscribed_dt]) - treatmt_strt_dt AS event_day
    FROM $emailed_assignments
    WHERE email_sent = 1
)
FROM $member_curves
