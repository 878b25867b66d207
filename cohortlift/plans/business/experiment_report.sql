WITH judged AS (
    SELECT a.*, c.* EXCLUDE (mne), e.email_sent, e.email_unsubscribed,
        coalesce((
            SELECT list(DISTINCT metric_name) FROM $all_outcomes o
            WHERE o.clnt_no = a.clnt_no AND success_dt BETWEEN treatmt_strt_dt AND treatmt_end_dt
        ), []) AS met
    FROM $assignment_business_values a
    JOIN $measured_campaigns c USING (mne)
    LEFT JOIN $email_engagement e ON e.clnt_no = a.clnt_no AND e.treatment_id = a.tactic_id
),
tags AS (SELECT DISTINCT clnt_id::VARCHAR AS clnt_no, tactic_id, experiment FROM $experiment_tags),
members AS (FROM judged JOIN tags USING (clnt_no, tactic_id) UNION ALL BY NAME FROM judged)
SELECT mne, experiment, campaign_description AS campaign_name, count(*) AS client_cnt,
    primary_metric, 100 * avg(list_contains(met, primary_metric)::INT) AS primary_rate,
    secondary_metric, 100 * avg(list_contains(met, secondary_metric)::INT) AS secondary_rate,
    tertiary_metric, 100 * avg(list_contains(met, known.metric_name)::INT) AS tertiary_rate,
    avg(attrition_rate) AS attrition_rate, avg(multi_product_rate) AS multi_product_rate,
    avg(engaged_rate) AS engaged_rate, avg(new_products) AS new_products,
    100 * avg(email_unsubscribed) FILTER (email_sent = 1) AS email_unsub_rate
FROM members LEFT JOIN $known_metrics known ON known.metric_name = tertiary_metric
GROUP BY ALL
