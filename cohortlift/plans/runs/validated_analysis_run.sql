WITH configured AS (SELECT mne, sum(violations) AS faults FROM $check_campaigns GROUP BY mne),
sizes AS (
    SELECT mne, count(*) AS assigned, count(clnt_no) FILTER (window_days > 0) AS kept
    FROM $prepare_assignments
    GROUP BY mne
),
unkeyed AS (
    SELECT mne, sum(null_key_rows)::BIGINT AS outcomes_quarantined
    FROM (SELECT DISTINCT mne, metric_name FROM $campaign_metrics) JOIN $check_outcomes o USING (metric_name)
    GROUP BY mne
),
drawn AS (
    SELECT mne, count(*) AS curve_rows,
        sum(client_cnt) FILTER (metric = 'PRIMARY' AND day = window_days)::BIGINT AS primary_clients,
        sum(success_cnt) FILTER (metric = 'PRIMARY' AND day = window_days)::BIGINT AS primary_successes
    FROM $sound_assignment_curves
    GROUP BY mne
),
judged AS (
    SELECT mne,
        CASE
            WHEN coalesce(kept, 0) = 0 THEN 'NO_POPULATION'
            WHEN faults > 0 THEN 'BAD_CONFIG'
            WHEN curve_rows IS NULL THEN 'NO_CURVES'
            ELSE 'PUBLISHED'
        END AS status,
        coalesce(assigned, 0) AS assignment_cnt, coalesce(assigned - kept, 0) AS assignments_quarantined
    FROM configured LEFT JOIN sizes USING (mne) LEFT JOIN drawn USING (mne)
)
FROM judged LEFT JOIN (SELECT 'PUBLISHED' AS status, * FROM unkeyed JOIN drawn USING (mne)) USING (mne, status)
