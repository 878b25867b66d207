WITH taken AS (FROM $primary_successes WHERE cohort IS NOT NULL),
days AS (
    SELECT *, unnest(range(window_days + 1))::INT AS day
    FROM (SELECT mne, cohort, coalesce(quantile_disc(window_days, 0.5), 90) AS window_days FROM taken GROUP BY ALL)
),
sides AS (
    SELECT mne, cohort, day, days.window_days, tst_grp_cd IS NOT DISTINCT FROM 'TG4' AS is_test, 1 AS clients,
        if(days_to_first_success <= day, 1, 0) AS successes
    FROM days JOIN taken USING (mne, cohort)
)
FROM $side_lift
