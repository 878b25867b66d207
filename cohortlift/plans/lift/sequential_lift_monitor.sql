WITH sided AS (FROM $sided_successes WHERE window_days >= 0),
looks AS (
    SELECT mne, cohort, unnest(
        generate_series(min(treatmt_strt_dt), least(max(treatmt_end_dt), DATE '2026-03-31'), INTERVAL 1 DAY)
    )::DATE AS look_dt
    FROM sided
    GROUP BY mne, cohort
),
counts AS (
    SELECT mne, cohort, look_dt,
        count(*) FILTER (is_test) AS test_clients,
        count(*) FILTER (is_test AND first_success_dt <= look_dt) AS test_successes,
        count(*) FILTER (NOT is_test) AS ctrl_clients,
        count(*) FILTER (NOT is_test AND first_success_dt <= look_dt) AS ctrl_successes
    FROM looks JOIN sided USING (mne, cohort)
    WHERE treatmt_strt_dt <= look_dt
    GROUP BY ALL
),
intervals AS (
    SELECT *, (test_successes + 1) / (test_clients + 2) AS qt, (ctrl_successes + 1) / (ctrl_clients + 2) AS qc,
        10000 * (qt * (1 - qt) / nullif(test_clients, 0) + qc * (1 - qc) / nullif(ctrl_clients, 0)) AS v,
        sqrt(v * (1 + v / 25) * ln((1 + 25 / v) / 0.0025)) AS margin,
        100 * test_successes / nullif(test_clients, 0) - 100 * ctrl_successes / nullif(ctrl_clients, 0) AS abs_lift
    FROM counts
)
SELECT * EXCLUDE (qt, qc, v, margin), abs_lift - margin AS cs_lower, abs_lift + margin AS cs_upper,
    min(look_dt) FILTER (cs_lower > 0 OR cs_upper < 0) OVER (PARTITION BY mne, cohort ORDER BY look_dt) AS decided_dt
FROM intervals
