WITH records AS (
    SELECT clnt_id::VARCHAR AS client, tactic_id AS deployment, 'offer ' || offr_sts_cd AS code, effectdate AS day
    FROM offer_snapshots
    UNION ALL
    SELECT clnt_no::VARCHAR, treatment_id, 'message ' || disposition_cd, disposition_dt_tm::DATE
    FROM feedback_master JOIN feedback_events USING (consumer_id_hashed, treatment_id)
)
SELECT mne, tactic_id, clnt_no, (count(code) > 0)::INT AS fulfillment_flag, min(day) AS fulfillment_dt
FROM $measured_assignments a
LEFT JOIN records ON client = clnt_no AND deployment = tactic_id AND CASE
    WHEN mne IN ('KNC', 'KHS', 'KWN') THEN code = 'offer 3'
    WHEN mne = 'KWL' THEN code IN ('offer 3', 'offer 4')
    ELSE code = 'message 1'
END
WHERE clnt_no IS NOT NULL
GROUP BY ALL
