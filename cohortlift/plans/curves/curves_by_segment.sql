WITH described AS (
    SELECT s.*, nullif(trim(region_cd, ' '), '') AS region, treatmt_strt_dt - open_dt AS tenure_days,
        CASE
            WHEN tenure_days < 365 THEN 'NEW' WHEN tenure_days < 1825 THEN 'MID' WHEN tenure_days >= 1825 THEN 'LONG'
        END AS tenure,
        CASE
            WHEN annual_profit < 0 THEN 'LOSS'
            WHEN annual_profit < 500 THEN 'LOW'
            WHEN annual_profit >= 500 THEN 'HIGH'
        END AS profit
    FROM $primary_successes s LEFT JOIN client_profiles p ON p.clnt_no::VARCHAR = s.clnt_no
),
members AS (
    SELECT mne, cohort, tst_grp_cd, unnest(['REGION', 'TENURE', 'PROFIT']) AS attribute,
        unnest([coalesce(found, 'UNKNOWN') FOR found IN [region, tenure, profit]]) AS segment,
        window_days, days_to_first_success AS event_day
    FROM described
)
FROM $member_curves
