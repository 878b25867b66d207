WITH in_scope AS (SELECT metric_name, clnt_no FROM $prepare_assignments a JOIN $campaign_metrics g USING (mne))
SELECT metric_name, clnt_no, success_dt, count(*) AS outcome_cnt
FROM $all_outcomes o SEMI JOIN in_scope USING (metric_name, clnt_no)
WHERE success_dt IS NOT NULL
GROUP BY ALL
