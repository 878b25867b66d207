-- The targeting decisions loaded in the study's years, with their client key.
SELECT nullif(regexp_replace(trim(tactic_evnt_id, ' '), '^0+(.)', '\1', 's'), '') AS clnt_no, *
FROM assignments
WHERE year(evnt_strt_dt) IN (2025, 2026)
