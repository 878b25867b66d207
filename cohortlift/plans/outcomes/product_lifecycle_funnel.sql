WITH RECURSIVE outcomes AS $curated_outcomes_build,
stages(stage, metric_name) AS (
    VALUES (1, 'card_acquisition'), (2, 'card_activation'), (3, 'card_usage'), (4, 'wallet_provisioning')
),
reached(clnt_no, issue_month, stage, reached_dt, days) AS (
    SELECT clnt_no, strftime(min(success_dt), '%Y-%m'), 1, min(success_dt), NULL::INT
    FROM outcomes WHERE metric_name = 'card_acquisition' GROUP BY clnt_no
    UNION ALL
    SELECT r.clnt_no, r.issue_month, s.stage, min(o.success_dt), min(o.success_dt - r.reached_dt)::INT
    FROM reached r
    JOIN stages s ON s.stage = r.stage + 1
    JOIN outcomes o ON o.clnt_no = r.clnt_no AND o.metric_name = s.metric_name AND o.success_dt >= r.reached_dt
    GROUP BY ALL
),
months AS (SELECT issue_month, count(*) AS entered FROM reached WHERE stage = 1 GROUP BY ALL)
SELECT issue_month, stage, metric_name, count(clnt_no) AS client_cnt, 100 * count(clnt_no) / min(entered) AS rate,
    quantile_disc(days, 0.5) AS median_days
FROM (FROM months, stages) steps LEFT JOIN reached USING (issue_month, stage)
GROUP BY ALL
