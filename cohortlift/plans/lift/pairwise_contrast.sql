WITH curves AS (
    SELECT *, unnest(['TST_GRP_CD', 'RPT_GRP_CD']) AS compare_by, unnest([rpt_grp_cd, tst_grp_cd]) AS within_cd,
        unnest([tst_grp_cd, rpt_grp_cd]) AS code
    FROM $conversion_curve_primary
)
SELECT mne, cohort, compare_by, within_cd, a.code AS group_a, b.code AS group_b, day,
    a.client_cnt AS clients_a, a.success_cnt AS successes_a, b.client_cnt AS clients_b, b.success_cnt AS successes_b,
    100 * (successes_a / clients_a - successes_b / clients_b) AS rate_diff
FROM curves a JOIN curves b USING (mne, cohort, compare_by, within_cd, day)
WHERE a.code < b.code AND day = least(a.window_days, b.window_days)
