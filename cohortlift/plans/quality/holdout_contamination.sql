WITH sided AS (FROM $measured_assignments a JOIN $arm_roles r USING (mne, tst_grp_cd) WHERE clnt_no IS NOT NULL),
held_out AS (
    SELECT DISTINCT mne, clnt_no, tactic_id,
        EXISTS (FROM sided t WHERE t.clnt_no = h.clnt_no AND t.tactic_id = h.tactic_id AND t.grp_role = 'treatment')
            AS was_treated,
        EXISTS (
            FROM $email_success_extract e
            WHERE e.clnt_no::VARCHAR = h.clnt_no AND e.treatment_id = h.tactic_id AND e.email_sent = 1
        ) AS was_mailed,
        EXISTS (FROM $fulfillment_extract f WHERE f.clnt_no = h.clnt_no AND f.tactic_id = h.tactic_id) AS was_paid
    FROM sided h
    WHERE grp_role = 'control'
)
SELECT mne, count(*) AS held_out, count(*) FILTER (was_treated) AS also_treated, count(*) FILTER (was_mailed) AS mailed,
    count(*) FILTER (was_paid) AS rewarded, count(*) FILTER (was_treated OR was_mailed OR was_paid) AS contaminated,
    100 * contaminated / count(*) AS contaminated_pct
FROM held_out
GROUP BY mne
