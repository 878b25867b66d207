WITH moments AS (
    SELECT clnt_no, tactic_id, mne, cohort, tst_grp_cd, rpt_grp_cd, unnest(['START', 'END']) AS moment,
        unnest([treatmt_strt_dt, treatmt_end_dt]) AS as_of_dt
    FROM $prepare_assignments
),
known AS (
    SELECT DISTINCT ON (clnt_no, m.tactic_id, as_of_dt) clnt_no, m.tactic_id, as_of_dt, effectdate AS snapshot_dt,
        coalesce(next_dt <= as_of_dt, false) AS is_stale, offr_id, chnl_cd, delvry_mthd_cd, offr_sts_cd, offr_reas_cd
    FROM moments m
    JOIN offer_snapshots o ON clnt_id::VARCHAR = clnt_no AND o.tactic_id = m.tactic_id AND effectdate <= as_of_dt
    JOIN (
        SELECT effectdate, lead(effectdate) OVER (ORDER BY effectdate) AS next_dt
        FROM offer_snapshots
        GROUP BY effectdate
    ) USING (effectdate)
    ORDER BY effectdate DESC, updt_tmstmp DESC NULLS LAST, offr_sts_cd DESC NULLS LAST, offr_reas_cd DESC NULLS LAST,
        chnl_cd DESC NULLS LAST, offr_id DESC NULLS LAST, delvry_mthd_cd DESC NULLS LAST
)
FROM moments LEFT JOIN known USING (clnt_no, tactic_id, as_of_dt)
