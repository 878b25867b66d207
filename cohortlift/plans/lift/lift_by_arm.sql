WITH curves AS (FROM $conversion_curve_primary c JOIN $arm_roles r USING (mne, tst_grp_cd)),
arms AS (SELECT DISTINCT mne, cohort, tst_grp_cd AS arm, rpt_grp_cd FROM curves WHERE grp_role = 'treatment'),
compared AS (FROM arms JOIN curves USING (mne, cohort, rpt_grp_cd) WHERE tst_grp_cd = arm OR grp_role = 'control'),
days AS (SELECT DISTINCT mne, cohort, arm, rpt_grp_cd, day FROM compared),
sides AS (
    SELECT mne, cohort, arm AS tst_grp_cd, rpt_grp_cd, days.day,
        grp_role = 'treatment' AS is_test, client_cnt AS clients, success_cnt AS successes
    FROM days JOIN compared USING (mne, cohort, arm, rpt_grp_cd)
    WHERE compared.day = least(days.day, window_days)
)
FROM $side_lift
