WITH rates AS (
    SELECT mne, tst_grp_cd, cohort, day, count(*) AS client_cnt,
        count(*) FILTER (days_to_first_success <= day) AS success_cnt, 100 * success_cnt / client_cnt AS rate
    FROM $primary_successes s JOIN (VALUES (14), (21), (28)) ages(day) ON treatmt_strt_dt + day <= DATE '2026-03-31'
    WHERE tst_grp_cd IS NOT NULL
    GROUP BY mne, tst_grp_cd, cohort, day
)
SELECT *, lag(cohort) OVER in_order AS prev_cohort, rate - lag(rate) OVER in_order AS rate_change
FROM rates
WINDOW in_order AS (PARTITION BY mne, tst_grp_cd, day ORDER BY cohort)
