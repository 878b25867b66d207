-- The captures of active or approved debit cards.
SELECT nullif(regexp_replace(trim(clnt_no, ' '), '^0+(.)', '\1', 's'), '') AS clnt_no, iss_dt, actv_dt, captr_dt
FROM cards
WHERE year(captr_dt) IN (2025, 2026) AND sts_cd IN ('06', '08') AND srvc_id = 36 AND iss_dt IS NOT NULL
