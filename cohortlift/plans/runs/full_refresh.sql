SELECT curves.*, DATE '2026-03-31' AS run_date, if(last_end_dt < run_date, 'CLOSED', 'ACTIVE') AS cohort_status
FROM $all_campaigns_analysis curves JOIN $cohort_ends ends USING (mne, cohort)
