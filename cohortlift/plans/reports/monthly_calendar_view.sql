WITH taken AS (
    SELECT *, strftime(first_success_dt, '%Y-%m') AS success_month
    FROM $primary_successes
    WHERE tst_grp_cd IS NOT NULL AND cohort IS NOT NULL
),
spans AS (
    SELECT mne, tst_grp_cd, date_trunc('month', min(treatmt_strt_dt)) AS first_dt,
        greatest(max(treatmt_strt_dt), max(first_success_dt)) AS last_dt
    FROM taken
    GROUP BY ALL
),
months AS (
    SELECT mne, tst_grp_cd, strftime(unnest(generate_series(first_dt, last_dt, INTERVAL 1 MONTH)), '%Y-%m') AS cal_month
    FROM spans
)
SELECT mne, tst_grp_cd, cal_month,
    count(*) FILTER (cohort = cal_month) AS started_cnt, count(*) FILTER (success_month = cal_month) AS success_cnt,
    count(*) FILTER (cohort <= cal_month) AS cum_started, count(*) FILTER (success_month <= cal_month) AS cum_successes,
    100 * cum_successes / cum_started AS cum_rate
FROM months JOIN taken USING (mne, tst_grp_cd)
GROUP BY mne, tst_grp_cd, cal_month
