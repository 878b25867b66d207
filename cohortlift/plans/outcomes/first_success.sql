SELECT a.*, g.metric, (count(o.success_dt) > 0)::INT AS success_flag, min(o.success_dt) AS first_success_dt,
    min(o.success_dt - a.treatmt_strt_dt)::INT AS days_to_first_success, count(o.success_dt) AS success_count
FROM $prepare_assignments a
JOIN $campaign_metrics g ON g.mne = a.mne
LEFT JOIN $all_outcomes o
    ON o.metric_name = g.metric_name AND o.clnt_no = a.clnt_no
    AND o.success_dt BETWEEN a.treatmt_strt_dt AND a.treatmt_end_dt
GROUP BY ALL
