WITH periods AS MATERIALIZED (
    SELECT row_number() OVER () AS period, mne, cohort, grp_role, clnt_no, treatmt_strt_dt - 1 AS eve,
        least(treatmt_end_dt, DATE '2026-03-31') AS last_day
    FROM $measured_assignments a JOIN $arm_roles r USING (mne, tst_grp_cd)
    WHERE clnt_no IS NOT NULL AND window_days >= 0 AND treatmt_strt_dt <= DATE '2026-03-31'
),
captures AS (
    SELECT card_id, nullif(regexp_replace(trim(clnt_no, ' '), '^0+(.)', '\1', 's'), '') AS clnt_no, srvc_id, iss_dt,
        captr_dt, sts_cd IN ('06', '08') AS is_open
    FROM card_captures
    WHERE card_id IS NOT NULL AND srvc_id IS NOT NULL
),
cards AS (
    SELECT period, srvc_id, card_id,
        coalesce(bool_or(iss_dt <= eve), false) AND coalesce(
            first(is_open ORDER BY captr_dt DESC, is_open DESC) FILTER (is_open IS NOT NULL AND captr_dt <= eve), true
        ) AS was_held,
        coalesce(bool_or(iss_dt <= last_day), false) AND coalesce(
            first(is_open ORDER BY captr_dt DESC, is_open DESC) FILTER (is_open IS NOT NULL AND captr_dt <= last_day),
            true
        ) AS is_held
    FROM periods JOIN captures USING (clnt_no)
    GROUP BY period, srvc_id, card_id
),
products AS (
    SELECT period, count(*) FILTER (was_held) AS had, count(*) FILTER (is_held) AS has,
        count(*) FILTER (is_held AND NOT was_held) AS gained, count(*) FILTER (was_held AND NOT is_held) AS lost
    FROM cards
    GROUP BY period, srvc_id
)
SELECT mne, cohort, grp_role, count(DISTINCT period) AS client_cnt, coalesce(sum(had), 0)::BIGINT AS cards_before,
    coalesce(sum(gained), 0)::BIGINT AS cards_gained, coalesce(sum(lost), 0)::BIGINT AS cards_lost,
    count(*) FILTER (had > 0) AS products_before, count(*) FILTER (has > 0 AND had = 0) AS products_gained,
    count(*) FILTER (had > 0 AND has = 0) AS products_lost
FROM periods LEFT JOIN products USING (period)
GROUP BY ALL
