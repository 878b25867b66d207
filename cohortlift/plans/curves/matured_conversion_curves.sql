WITH members AS (
    SELECT *, (quantile_disc(window_days, 0.5) OVER (PARTITION BY mne, cohort, tst_grp_cd))::INT AS median
    FROM $primary_successes
    WHERE tst_grp_cd IS NOT NULL AND window_days >= 0 AND treatmt_strt_dt <= DATE '2026-03-31'
),
member_days AS (
    SELECT *, day <= least(window_days, days_to_first_success, DATE '2026-03-31' - treatmt_strt_dt) AS observed
    FROM (SELECT *, unnest(range(median + 1))::INT AS day FROM members)
),
daily AS (
    SELECT mne, cohort, tst_grp_cd, day, median AS window_days, count(*) FILTER (observed) AS at_risk,
        count(*) FILTER (observed AND days_to_first_success = day) AS converted
    FROM member_days
    GROUP BY mne, cohort, tst_grp_cd, day, median
),
running AS (
    SELECT *, product(1 - converted / nullif(at_risk, 0)) OVER so_far AS unconverted,
        sum(if(at_risk > converted, converted / (at_risk * (at_risk - converted)), 0)) OVER so_far AS variance
    FROM daily
    WINDOW so_far AS (PARTITION BY mne, cohort, tst_grp_cd ORDER BY day)
)
SELECT * EXCLUDE (unconverted, variance), if(at_risk > 0 OR unconverted = 0, 100 - 100 * unconverted, NULL) AS rate,
    if(rate IS NOT NULL, 100 * unconverted * sqrt(variance), NULL) AS std_error
FROM running
