WITH members AS (
    SELECT mne, metric, cohort, rpt_grp_cd, coalesce(trim(tactic_cell_cd, ' '), 'UNKNOWN') AS channel,
        grp_role = 'treatment' AS is_test, c.window_days AS curve_days,
        if(days_to_first_success <= c.window_days, days_to_first_success, NULL) AS event_day, count(*) AS clients
    FROM $first_success s
    JOIN (FROM $conversion_curves WHERE day = 0) c USING (mne, cohort, tst_grp_cd, rpt_grp_cd, metric)
    JOIN $arm_roles r USING (mne, tst_grp_cd)
    GROUP BY ALL
),
views AS (
    SELECT mne, metric, cohort, rpt_grp_cd, channel
    FROM members
    GROUP BY mne, metric, CUBE (cohort, rpt_grp_cd, channel)
    HAVING grouping(channel) = 1 OR bool_or(is_test)
),
fitting AS (
    SELECT v.*, is_test, event_day, clients,
        max(curve_days) OVER (PARTITION BY v.mne, v.metric, v.cohort, v.rpt_grp_cd, v.channel) AS window_days
    FROM views v JOIN members m ON m.mne = v.mne AND m.metric = v.metric
    WHERE coalesce(m.cohort = v.cohort, true) AND coalesce(m.rpt_grp_cd = v.rpt_grp_cd, true)
        AND (NOT is_test OR coalesce(m.channel = v.channel, true))
),
sides AS (
    SELECT mne, metric, cohort, rpt_grp_cd, channel, day, window_days, channel IS NULL AS is_causal, is_test, clients,
        if(event_day <= day, clients, 0) AS successes
    FROM (SELECT *, unnest(range(window_days + 1))::INT AS day FROM fitting)
)
FROM $side_lift
