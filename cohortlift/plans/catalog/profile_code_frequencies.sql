SELECT *, count(*) AS row_cnt
FROM (
    SELECT 'tst_grp_cd' AS profile, tst_grp_cd AS code_a, NULL::VARCHAR AS code_b FROM assignments
    UNION ALL SELECT 'rpt_grp_cd', rpt_grp_cd, NULL FROM assignments
    UNION ALL SELECT 'chnl_cd', chnl_cd::VARCHAR, NULL FROM offer_snapshots
    UNION ALL SELECT 'status_reason', offr_sts_cd::VARCHAR, offr_reas_cd::VARCHAR FROM offer_snapshots
)
GROUP BY profile, code_a, code_b
