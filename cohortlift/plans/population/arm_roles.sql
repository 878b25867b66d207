WITH arms AS (
    SELECT DISTINCT mne, tst_grp_cd FROM $prepare_assignments WHERE mne IS NOT NULL AND tst_grp_cd IS NOT NULL
),
marked AS (
    FROM arms
    INTERSECT
    SELECT mne, grp_cd FROM group_labels WHERE grp_field = 'TST_GRP_CD' AND grp_role = 'control'
),
controls AS (
    SELECT mne, list(tst_grp_cd) AS codes, 'label' AS role_source FROM marked GROUP BY mne
    UNION ALL
    SELECT mne, [max(tst_grp_cd)], 'default' FROM arms ANTI JOIN marked USING (mne) GROUP BY mne
)
SELECT mne, tst_grp_cd, if(list_contains(codes, tst_grp_cd), 'control', 'treatment') AS grp_role, role_source
FROM arms JOIN controls USING (mne)
