-- Each assignment with its own value of every business metric, null where that is unknown.
WITH captures AS (
    SELECT *, nullif(regexp_replace(trim(clnt_no, ' '), '^0+(.)', '\1', 's'), '') AS holder,
        trim(sts_cd, ' ') IN ('06', '08', '6', '8') AS is_open
    FROM card_captures
    WHERE card_id IS NOT NULL AND captr_dt <= DATE '2026-03-31'
),
held AS (
    SELECT first(holder ORDER BY captr_dt DESC, holder DESC) FILTER (holder IS NOT NULL) AS holder,
        first(is_open ORDER BY captr_dt DESC, is_open DESC) FILTER (is_open IS NOT NULL) AS is_open,
        max(captr_dt) FILTER (sts_cd IS NOT NULL) AS status_dt, min(iss_dt) AS iss_dt
    FROM captures
    GROUP BY card_id
),
scores AS (
    SELECT clnt_no::VARCHAR AS client,
        100 * count(DISTINCT treatment_id) FILTER (disposition_cd IN (2, 3, 12, 22))
            / count(DISTINCT treatment_id) AS score
    FROM feedback_master JOIN feedback_events USING (consumer_id_hashed, treatment_id)
    GROUP BY ALL
)
SELECT a.*,
    CASE WHEN r.clnt_no IS NOT NULL AND treatmt_strt_dt IS NOT NULL
        THEN if(r.end_dt BETWEEN treatmt_strt_dt AND DATE '2026-03-31', 100, 0) END AS attrition_rate,
    (
        SELECT if(bool_and(is_open IS FALSE) AND max(status_dt) >= treatmt_strt_dt, 100, 0)
        FROM held WHERE holder = a.clnt_no AND treatmt_strt_dt IS NOT NULL GROUP BY holder
    ) AS card_attrition_rate,
    CASE WHEN a.clnt_no IS NOT NULL AND treatmt_strt_dt IS NOT NULL THEN (
        SELECT count(*) FROM held WHERE holder = a.clnt_no AND iss_dt BETWEEN treatmt_strt_dt AND DATE '2026-03-31'
    ) END AS new_products,
    product_cnt AS products_held, 100 * (product_cnt >= 2)::INT AS multi_product_rate,
    score AS engagement_score, 100 * (score > 30)::INT AS engaged_rate,
    avg_balance, annual_profit, 100 * (annual_profit < 0)::INT AS loss_making_rate
FROM $prepare_assignments a
LEFT JOIN client_profiles p ON p.clnt_no::VARCHAR = a.clnt_no
LEFT JOIN client_relationships r ON r.clnt_no::VARCHAR = a.clnt_no
LEFT JOIN scores ON client = a.clnt_no
