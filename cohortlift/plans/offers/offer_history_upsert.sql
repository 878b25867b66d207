SELECT DISTINCT ON (clnt_id, offr_id) clnt_id, offr_id, updt_tmstmp, offr_sts_cd, offr_reas_cd, chnl_cd, tactic_id,
    min(effectdate) OVER offer AS first_seen, effectdate AS last_seen,
    count(DISTINCT effectdate) OVER offer AS snapshot_cnt,
    effectdate = (SELECT max(effectdate) FROM offer_snapshots) AS is_current
FROM offer_snapshots
WHERE clnt_id IS NOT NULL AND offr_id IS NOT NULL
WINDOW offer AS (PARTITION BY clnt_id, offr_id)
ORDER BY effectdate DESC, updt_tmstmp DESC NULLS LAST, offr_sts_cd DESC NULLS LAST, offr_reas_cd DESC NULLS LAST,
    chnl_cd DESC NULLS LAST, tactic_id DESC NULLS LAST
