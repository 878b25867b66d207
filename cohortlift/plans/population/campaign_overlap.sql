WITH taken AS (
    FROM $prepare_assignments a JOIN $arm_roles r USING (mne, tst_grp_cd)
    WHERE clnt_no IS NOT NULL AND window_days >= 0
),
sizes AS (SELECT mne, count(DISTINCT clnt_no) AS clients FROM taken GROUP BY mne),
pairs AS (
    SELECT a.mne, b.mne AS other_mne, count(DISTINCT a.clnt_no) AS shared_clients,
        count(DISTINCT a.clnt_no) FILTER (a.grp_role = 'control' AND b.grp_role = 'treatment') AS exposed_controls
    FROM taken a JOIN taken b ON a.clnt_no = b.clnt_no AND a.mne <> b.mne
    WHERE a.treatmt_strt_dt <= b.treatmt_end_dt AND b.treatmt_strt_dt <= a.treatmt_end_dt
    GROUP BY ALL
)
SELECT pairs.*, 100 * shared_clients / clients AS shared_pct FROM pairs JOIN sizes USING (mne)
