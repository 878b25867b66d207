SELECT a.*, o.success_dt, (o.success_dt - a.treatmt_strt_dt)::INT AS days_to_success
FROM $prepare_assignments a
JOIN $measured_campaigns c ON c.mne = a.mne
LEFT JOIN $curated_outcomes_build o
    ON o.metric_name = c.primary_metric AND o.clnt_no = a.clnt_no
    AND o.success_dt BETWEEN a.treatmt_strt_dt AND a.treatmt_end_dt
