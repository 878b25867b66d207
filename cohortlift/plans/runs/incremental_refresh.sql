WITH closed AS (FROM $previous_run_curves WHERE cohort_status = 'CLOSED')
FROM closed
UNION ALL
SELECT curves.*, DATE '2026-03-31', if(last_end_dt < DATE '2026-03-31', 'CLOSED', 'ACTIVE')
FROM $conversion_curves curves JOIN $cohort_ends ends USING (mne, cohort) ANTI JOIN closed USING (mne, cohort)
