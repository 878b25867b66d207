-- The day on which the last window of each campaign's cohort closes.
SELECT mne, cohort, max(treatmt_end_dt) AS last_end_dt FROM $prepare_assignments GROUP BY ALL
