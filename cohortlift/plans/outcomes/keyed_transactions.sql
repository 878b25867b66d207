-- The transactions loaded in the study's years, with their client key.
SELECT nullif(regexp_replace(trim(substr(clnt_crd_no, 7, 9), ' '), '^0+(.)', '\1', 's'), '') AS clnt_no, *
FROM card_txns
WHERE year(snap_dt) IN (2025, 2026)
