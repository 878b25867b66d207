WITH per_metric AS (
    SELECT mne, metric_name, 100 * count(event_day) / count(*) AS rate FROM $every_metric_successes GROUP BY ALL
),
rates AS (SELECT mne, map_from_entries(list((metric_name, rate))) AS rate FROM per_metric GROUP BY mne),
email AS (
    SELECT mne, count(*) AS client_cnt, 100 * avg(email_unsubscribed) FILTER (email_sent = 1) AS email_unsub_rate
    FROM $emailed_assignments
    GROUP BY mne
)
SELECT mne, campaign_description AS campaign_name, client_cnt, primary_metric, rate[primary_metric] AS primary_rate,
    secondary_metric, rate[secondary_metric] AS secondary_rate, tertiary_metric, rate[tertiary_metric] AS tertiary_rate,
    email_unsub_rate
FROM campaign_catalog JOIN rates USING (mne) JOIN email USING (mne)
