SELECT k.metric_name, count(o.metric_name) AS row_cnt, row_cnt - count(clnt_no) AS null_key_rows,
    row_cnt - count(success_dt) AS null_date_rows, count(DISTINCT success_dt || ' ' || clnt_no) AS distinct_outcomes,
    min(success_dt) AS min_success_dt, max(success_dt) AS max_success_dt, null_key_rows = 0 AS passed
FROM $known_metrics k LEFT JOIN $all_outcomes o ON o.metric_name = k.metric_name
GROUP BY k.metric_name
