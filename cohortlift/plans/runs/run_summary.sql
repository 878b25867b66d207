SELECT mne, count(day) AS curve_rows, min(breakdown_rows) AS breakdown_rows, count(DISTINCT cohort) AS cohort_cnt,
    coalesce(string_agg(DISTINCT metric, ',' ORDER BY metric), '') AS metrics,
    coalesce(string_agg(DISTINCT tst_grp_cd, ',' ORDER BY tst_grp_cd), '') AS test_groups,
    coalesce(string_agg(DISTINCT rpt_grp_cd, ',' ORDER BY rpt_grp_cd), '') AS report_groups
FROM (SELECT mne, count(*) AS breakdown_rows FROM $channel_breakdown GROUP BY mne) breakdown
LEFT JOIN $all_campaigns_analysis curves USING (mne)
GROUP BY mne
