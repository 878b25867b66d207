WITH assigned AS (FROM $prepare_assignments WHERE mne IS NOT NULL),
entries AS (
    FROM assigned
    UNION ALL BY NAME
    SELECT a.*, experiment, exp_type, exp_impact, exp_method
    FROM assigned a JOIN $experiment_tags t ON clnt_id::VARCHAR = clnt_no AND t.tactic_id = a.tactic_id
),
declared AS (
    SELECT mne, experiment, attribute, value, count(DISTINCT (clnt_no, tactic_id)) AS contacts
    FROM entries UNPIVOT (value FOR attribute IN (exp_type, exp_impact, exp_method))
    GROUP BY ALL
),
commonest AS (
    SELECT mne, experiment,
        first(value ORDER BY contacts DESC, value) FILTER (attribute = 'exp_type') AS exp_type,
        first(value ORDER BY contacts DESC, value) FILTER (attribute = 'exp_impact') AS exp_impact,
        first(value ORDER BY contacts DESC, value) FILTER (attribute = 'exp_method') AS exp_method
    FROM declared
    GROUP BY ALL
),
sized AS (
    SELECT mne, experiment,
        CASE
            WHEN min(treatmt_strt_dt) > DATE '2026-03-31' THEN 'PLANNED'
            WHEN max(treatmt_end_dt) < DATE '2026-03-31' THEN 'PAST'
            ELSE 'IN_MARKET'
        END AS status,
        min(treatmt_strt_dt) AS active_from, max(treatmt_end_dt) AS active_to,
        count(DISTINCT tactic_id) AS deployment_cnt, count(DISTINCT clnt_no) AS unique_clients,
        count(DISTINCT [tactic_id, tst_grp_cd, rpt_grp_cd, treatmt_mn]) AS design_cells
    FROM entries
    GROUP BY mne, experiment
)
FROM sized LEFT JOIN commonest USING (mne, experiment)
