SELECT mne, cohort, metric, rpt_grp_cd, day, sum(client_cnt)::BIGINT AS client_cnt,
    sum(success_cnt)::BIGINT AS success_cnt, 100 * sum(success_cnt) / sum(client_cnt) AS rate
FROM $all_campaigns_analysis
GROUP BY ALL
