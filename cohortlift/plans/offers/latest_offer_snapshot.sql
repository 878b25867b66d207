WITH parsed AS (
    SELECT *, [
        CASE
            WHEN text LIKE '0000-%' OR text LIKE '%0000' THEN NULL
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(text, '\d\d[A-Z]{3}\d{4}') THEN try_strptime(text, '%d%b%Y')::DATE
        END
        FOR text IN [trim(offr_strt_dt, ' '), trim(offr_end_dt, ' ')]
    ] AS dates
    FROM $newest_offers
)
SELECT offr_id, clnt_id, tactic_id, chnl_cd, delvry_mthd_cd, offr_sts_cd, offr_reas_cd, treatmt_dtl,
    dates[1] AS offr_strt_dt, dates[2] AS offr_end_dt, effectdate
FROM parsed
