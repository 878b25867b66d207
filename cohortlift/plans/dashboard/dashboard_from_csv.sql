WITH slices AS (
    SELECT mne, cohort, metric, unnest(['TST_GRP_CD', 'TST_GRP_CD', 'RPT_GRP_CD', 'RPT_GRP_CD']) AS compare_by,
        unnest([rpt_grp_cd, NULL, tst_grp_cd, NULL]) AS filter_value,
        unnest([tst_grp_cd, tst_grp_cd, rpt_grp_cd, rpt_grp_cd]) AS group_cd, day, client_cnt, success_cnt
    FROM $all_campaigns_analysis
),
pooled AS (
    SELECT mne, cohort, metric, compare_by, filter_value, group_cd, day,
        sum(client_cnt)::BIGINT AS client_cnt, sum(success_cnt)::BIGINT AS success_cnt
    FROM slices
    GROUP BY ALL
)
SELECT *, round(10000 * success_cnt / client_cnt) / 100 AS rate
FROM pooled
QUALIFY day = max(day) OVER (PARTITION BY mne, cohort, metric, compare_by, filter_value, group_cd)
