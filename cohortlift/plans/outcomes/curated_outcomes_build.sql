SELECT DISTINCT *, 1 AS success_flag FROM $all_outcomes WHERE clnt_no IS NOT NULL AND success_dt IS NOT NULL
