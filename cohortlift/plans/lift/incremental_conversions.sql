WITH strata AS (
    SELECT mne, count(*) FILTER (is_test) AS treated, sum(success_flag) FILTER (is_test) AS converted,
        avg(success_flag) FILTER (NOT is_test) AS control_share
    FROM $sided_successes
    WHERE cohort IS NOT NULL AND rpt_grp_cd IS NOT NULL
    GROUP BY mne, cohort, rpt_grp_cd
    HAVING count(DISTINCT is_test) = 2
),
costs AS (SELECT mne, sum(fulfillment_amt) AS paid FROM $fulfillment_extract GROUP BY mne)
SELECT mne, sum(treated)::BIGINT AS test_clients, sum(converted)::BIGINT AS test_successes,
    sum(treated * control_share) AS expected_successes, round(test_successes - expected_successes, 9) AS incremental,
    coalesce(min(paid), 0) AS reward_cost, if(incremental > 0, reward_cost / incremental, NULL) AS cost_per_incremental
FROM strata LEFT JOIN costs USING (mne)
GROUP BY mne
