WITH arms AS (
    SELECT l.mne, grp_cd AS tst_grp_cd, planned_pct, count(DISTINCT clnt_no) AS client_cnt
    FROM group_labels l LEFT JOIN $prepare_assignments a ON a.mne = l.mne AND a.tst_grp_cd = grp_cd
    WHERE grp_field = 'TST_GRP_CD' AND planned_pct > 0
    GROUP BY ALL
),
shares AS (
    SELECT *, sum(client_cnt) OVER (PARTITION BY mne) AS n, planned_pct / sum(planned_pct) OVER (PARTITION BY mne) AS p
    FROM arms
)
SELECT mne, tst_grp_cd, planned_pct, client_cnt, n * p AS expected_cnt,
    round((client_cnt - n * p) / nullif(sqrt(n * p * (1 - p)), 0), 9) AS z_score,
    coalesce(abs(z_score) > 3, false) AS off_plan
FROM shares
