WITH latest AS (
    SELECT DISTINCT ON (clnt_id, tactic_id) *, count(*) OVER (PARTITION BY clnt_id, tactic_id) AS offer_rows
    FROM $newest_offers
    ORDER BY updt_tmstmp DESC NULLS LAST, offr_sts_cd DESC NULLS LAST, offr_reas_cd DESC NULLS LAST,
        chnl_cd DESC NULLS LAST, offr_id DESC NULLS LAST, delvry_mthd_cd DESC NULLS LAST
)
SELECT clnt_no, a.tactic_id, mne, cohort, tst_grp_cd, rpt_grp_cd, coalesce(offer_rows, 0) AS offer_rows,
    offr_id, chnl_cd, delvry_mthd_cd, offr_sts_cd, offr_reas_cd
FROM $prepare_assignments a LEFT JOIN latest ON clnt_id::VARCHAR = clnt_no AND latest.tactic_id = a.tactic_id
