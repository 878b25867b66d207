SELECT mne, cohort, count(*) FILTER (is_test) AS test_clients, count(*) FILTER (NOT is_test) AS ctrl_clients,
    100 * avg(success_flag) AS pooled_rate,
    (1.959963984540054 + 0.8416212335729143)
        * sqrt(nullif(pooled_rate * (100 - pooled_rate), 0) * count(*) / nullif(test_clients * ctrl_clients, 0))
        AS detectable_lift
FROM $sided_successes
WHERE cohort IS NOT NULL
GROUP BY mne, cohort
