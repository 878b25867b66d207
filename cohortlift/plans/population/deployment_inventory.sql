SELECT tactic_id, mne, count(*) AS client_cnt, count(DISTINCT clnt_no) AS unique_clients,
    count(*) FILTER (contains(tactic_cell_cd, 'EM')) AS email_cnt, email_cnt > 0 AS is_email,
    min(treatmt_strt_dt) AS first_start_dt, max(treatmt_end_dt) AS last_end_dt
FROM $prepare_assignments
WHERE tactic_id IS NOT NULL
GROUP BY tactic_id, mne
