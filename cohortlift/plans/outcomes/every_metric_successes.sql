-- Each measured assignment once per standard metric, with the days to its first outcome inside the window.
SELECT a.*, k.metric_name, min(o.success_dt - a.treatmt_strt_dt) AS event_day
FROM $measured_assignments a
JOIN $known_metrics k ON true
LEFT JOIN $curated_outcomes_build o
    ON o.metric_name = k.metric_name AND o.clnt_no = a.clnt_no
    AND o.success_dt BETWEEN a.treatmt_strt_dt AND a.treatmt_end_dt
GROUP BY ALL
