SELECT *, row_number() OVER (PARTITION BY mne, dimension ORDER BY dim_value)::INT AS sort_pos,
    dense_rank() OVER (ORDER BY mne)::INT AS campaign_pos
FROM (
    SELECT DISTINCT mne, unnest(['COHORT', 'METRIC', 'TST_GRP_CD', 'RPT_GRP_CD']) AS dimension,
        unnest([cohort, metric, tst_grp_cd, rpt_grp_cd]) AS dim_value
    FROM $all_campaigns_analysis
)
