WITH periods(mne, period_days) AS (VALUES ('KNC', 30), ('KAC', 30), ('KSP', 30), ('KWL', 30), ('KHS', 90), ('KWN', 90)),
timed AS (
    SELECT *, if(period_days IS NULL, treatmt_end_dt, treatmt_strt_dt + period_days) AS period_end_dt
    FROM $prepare_assignments a LEFT JOIN periods USING (mne)
),
members AS (
    SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, metric, coalesce(period_days, window_days) AS window_days,
        (
            SELECT min(success_dt) FROM $all_outcomes o
            WHERE o.metric_name = g.metric_name AND o.clnt_no = timed.clnt_no
                AND success_dt BETWEEN treatmt_strt_dt AND period_end_dt
        ) - treatmt_strt_dt AS event_day
    FROM timed JOIN $campaign_metrics g USING (mne)
),
statuses AS (
    SELECT mne, cohort, period_days, if(max(period_end_dt) < DATE '2026-03-31', 'CLOSED', 'ACTIVE') AS cohort_status
    FROM timed
    GROUP BY ALL
)
FROM $member_curves curves JOIN statuses USING (mne, cohort)
