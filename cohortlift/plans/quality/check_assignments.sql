WITH counts AS (
    SELECT c.mne, count(a.mne) AS checked, (count(a.mne) = 0)::BIGINT AS not_empty,
        count(a.mne) FILTER (clnt_no IS NULL) AS client_key_present,
        count(a.mne) FILTER (treatmt_strt_dt IS NULL) AS start_date_present,
        count(a.mne) FILTER (coalesce(window_days, 0) <= 0) AS window_positive,
        count(a.mne) FILTER (cohort || tst_grp_cd || rpt_grp_cd IS NULL) AS cell_complete,
        count(a.mne) FILTER (contains(tactic_cell_cd, 'EM') AND (clnt_no IS NULL OR treatmt_strt_dt IS NULL))
            AS email_keys_present
    FROM $measured_campaigns c LEFT JOIN $prepare_assignments a ON a.mne = c.mne
    GROUP BY c.mne
)
SELECT mne, rule_name, checked, violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (mne, checked)) INTO NAME rule_name VALUE violations)
