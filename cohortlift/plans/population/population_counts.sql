SELECT mne, dimension, dim_value, count(*) AS client_cnt
FROM (
    SELECT mne, unnest(['TST_GRP_CD', 'RPT_GRP_CD', 'CHANNEL']) AS dimension,
        unnest([tst_grp_cd, rpt_grp_cd, trim(tactic_cell_cd, ' ')]) AS dim_value
    FROM $prepare_assignments
)
GROUP BY ALL
