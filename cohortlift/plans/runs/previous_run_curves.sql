-- The conversion curves and cohort statuses of a run that saw only what had arrived by the end of February 2026.
WITH assignments AS (FROM main.assignments WHERE evnt_strt_dt <= DATE '2026-02-28'),
cards AS (FROM main.cards WHERE captr_dt <= DATE '2026-02-28'),
card_txns AS (FROM main.card_txns WHERE snap_dt <= DATE '2026-02-28'),
auth_log AS (FROM main.auth_log WHERE txn_dt <= DATE '2026-02-28')
SELECT curves.*, DATE '2026-02-28' AS run_date, if(last_end_dt < run_date, 'CLOSED', 'ACTIVE') AS cohort_status
FROM $conversion_curves curves JOIN $cohort_ends ends USING (mne, cohort)
