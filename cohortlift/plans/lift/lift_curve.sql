WITH curves AS (FROM $conversion_curves c JOIN $arm_roles r USING (mne, tst_grp_cd)),
days AS (SELECT mne, cohort, metric, day, max(window_days) AS window_days FROM curves GROUP BY ALL),
sides AS (
    SELECT days.*, grp_role = 'treatment' AS is_test, client_cnt AS clients, success_cnt AS successes
    FROM days JOIN curves USING (mne, cohort, metric)
    WHERE curves.day = least(days.day, curves.window_days)
)
FROM $side_lift
