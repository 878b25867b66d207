-- Each measured assignment with the days to its client's next primary outcome, however long after the window.
SELECT a.*, min(o.success_dt - a.treatmt_strt_dt)::INT AS wait_days
FROM $prepare_assignments a
JOIN $measured_campaigns c ON c.mne = a.mne
LEFT JOIN $all_outcomes o
    ON o.metric_name = c.primary_metric AND o.clnt_no = a.clnt_no AND o.success_dt >= a.treatmt_strt_dt
GROUP BY ALL
