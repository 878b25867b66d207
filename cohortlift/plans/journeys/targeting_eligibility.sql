WITH issued AS (FROM cards WHERE sts_cd IN ('06', '08') AND srvc_id = 36 AND iss_dt IS NOT NULL),
events AS (
    SELECT 'card_acquisition' AS metric_name, clnt_no AS number, iss_dt AS success_dt FROM issued
    UNION ALL SELECT 'card_activation', clnt_no, actv_dt FROM issued
    UNION ALL SELECT 'wallet_provisioning', clnt_no, success_dt FROM $metric_wallet_provisioning
    UNION ALL SELECT 'card_usage', substr(clnt_crd_no, 7, 9), txn_dt FROM card_txns
    WHERE srvc_cd = 36 AND amt1 > 0 AND (txn_tp IN (10, 13) AND msg_tp = '0210' OR txn_tp = 12 AND msg_tp = '0220')
),
history AS (SELECT *, nullif(regexp_replace(trim(number, ' '), '^0+(.)', '\1', 's'), '') AS client FROM events),
known AS (
    SELECT s.*, primary_metric AS goal,
        (SELECT list(DISTINCT metric_name) FROM history WHERE client = clnt_no AND success_dt < treatmt_strt_dt) AS had
    FROM $primary_successes s JOIN campaign_catalog USING (mne)
),
counted AS (
    SELECT mne, cohort,
        CASE
            WHEN clnt_no IS NULL OR treatmt_strt_dt IS NULL THEN 'UNKNOWN'
            WHEN list_contains(had, goal) THEN 'ALREADY_MET'
            WHEN goal = 'card_acquisition' THEN 'ELIGIBLE'
            WHEN list_contains(had, if(goal = 'card_usage', 'card_activation', 'card_acquisition')) THEN 'ELIGIBLE'
            ELSE 'NOT_READY'
        END AS eligibility,
        count(*) AS client_cnt, count(first_success_dt) AS success_cnt
    FROM known
    GROUP BY ALL
)
SELECT mne, cohort, eligibility, client_cnt,
    100 * client_cnt / sum(client_cnt) OVER (PARTITION BY mne, cohort) AS share,
    success_cnt, 100 * success_cnt / client_cnt AS rate
FROM counted
