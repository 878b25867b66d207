SELECT *, dense_rank() OVER (PARTITION BY mne ORDER BY cohort DESC)::INT AS cohort_rank
FROM $all_campaigns_analysis
QUALIFY cohort_rank <= 3
