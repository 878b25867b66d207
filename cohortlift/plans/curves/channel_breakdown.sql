SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, coalesce(trim(tactic_cell_cd, ' '), 'UNKNOWN') AS channel,
    count(*) AS client_cnt, count(first_success_dt) AS success_cnt,
    round_even(10000 * count(first_success_dt) / count(*), 0) / 100 AS rate
FROM $primary_successes
GROUP BY ALL
