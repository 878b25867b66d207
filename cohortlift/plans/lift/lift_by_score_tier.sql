WITH scores AS (SELECT clnt_no, tactic_id, max(selt_affinity_mdl_scor) AS score FROM $keyed_decisions GROUP BY ALL),
sides AS (
    SELECT mne,
        if(score IS NULL, 0, 1 + 10 * (rank() OVER ascending - 1) // count(score) OVER (PARTITION BY mne))::INT AS tier,
        is_test, 1 AS clients, success_flag AS successes
    FROM $sided_successes s LEFT JOIN scores USING (clnt_no, tactic_id)
    WINDOW ascending AS (PARTITION BY mne ORDER BY score NULLS LAST)
)
FROM $side_lift
