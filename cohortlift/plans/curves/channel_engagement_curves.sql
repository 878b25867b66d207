WITH wanted(metric, code, channel, earlier_code) AS (
    VALUES ('EMAIL_BOUNCE', 5, NULL, 1), ('MOBILE_VIEW', 11, 'MB', NULL), ('MOBILE_CLICK', 12, NULL, 11),
        ('MOBILE_DISMISS', 13, NULL, 11), ('ONLINE_VIEW', 21, 'IM', NULL), ('ONLINE_CLICK', 22, NULL, 21)
),
latest AS (
    SELECT clnt_no::VARCHAR AS client, treatment_id, disposition_cd, max(disposition_dt_tm)::DATE AS event_dt
    FROM feedback_master JOIN feedback_events USING (consumer_id_hashed, treatment_id)
    GROUP BY ALL
),
members AS (
    SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, metric, window_days, own.event_dt - treatmt_strt_dt AS event_day
    FROM (FROM $measured_assignments a, wanted) candidates
    LEFT JOIN latest own ON own.client = clnt_no AND own.treatment_id = tactic_id AND own.disposition_cd = code
    LEFT JOIN latest earlier
        ON earlier.client = clnt_no AND earlier.treatment_id = tactic_id AND earlier.disposition_cd = earlier_code
    WHERE contains(tactic_cell_cd, channel) OR earlier.client IS NOT NULL
)
FROM $member_curves
