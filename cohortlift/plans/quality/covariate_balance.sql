WITH scores AS (SELECT clnt_no, tactic_id, max(selt_affinity_mdl_scor) AS score FROM $keyed_decisions GROUP BY ALL),
traits AS (
    SELECT mne, grp_role, unnest(['targeting_score', 'tenure_days', 'products_held', 'annual_profit']) AS covariate,
        unnest([score::DOUBLE, treatmt_strt_dt - open_dt, product_cnt, annual_profit]) AS trait
    FROM $measured_assignments a
    JOIN $arm_roles r USING (mne, tst_grp_cd)
    LEFT JOIN scores USING (clnt_no, tactic_id)
    LEFT JOIN client_profiles p ON p.clnt_no::VARCHAR = a.clnt_no
),
moments AS (
    SELECT mne, covariate, grp_role, count(trait) AS clients, avg(trait) AS mean, var_samp(trait) AS variance
    FROM traits
    GROUP BY ALL
)
SELECT mne, covariate, coalesce(t.clients, 0) AS test_clients, t.mean AS test_mean,
    coalesce(c.clients, 0) AS ctrl_clients, c.mean AS ctrl_mean,
    (t.mean - c.mean) / nullif(sqrt((t.variance + c.variance) / 2), 0) AS std_difference,
    abs(std_difference) > 0.1 AS imbalanced
FROM (FROM moments WHERE grp_role = 'treatment') t FULL JOIN (FROM moments WHERE grp_role = 'control') c
    USING (mne, covariate)
