SELECT DISTINCT clnt_no, tactic_id, treatmt_strt_dt, treatmt_end_dt,
    trim(tst_grp_cd, ' ') AS tst_grp_cd, trim(rpt_grp_cd, ' ') AS rpt_grp_cd,
    treatmt_mn, tactic_cell_cd, strtgy_src_cd, addnl_decisn_data1, addnl_decisn_data2, addnl_decisn_data3,
    substr(tactic_id, 8, 3) AS mne,
    (treatmt_end_dt - treatmt_strt_dt)::INT AS window_days,
    strftime(treatmt_strt_dt, '%Y-%m') AS cohort
FROM $keyed_decisions
