SELECT mne, metric, metric_name, campaign_description AS campaign_name, success_type, source_table, date_field
FROM (
    SELECT *, unnest(['PRIMARY', 'SECONDARY']) AS metric, unnest([primary_metric, secondary_metric]) AS metric_name
    FROM $measured_campaigns
) goals
JOIN $known_metrics known USING (metric_name)
