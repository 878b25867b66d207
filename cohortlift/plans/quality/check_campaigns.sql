SELECT mne, rule_name, found_value, if(holds, 0, 1)::BIGINT AS violations
FROM (
    SELECT mne,
        unnest(['name_present', 'success_type_known', 'primary_metric_known', 'secondary_metric_known']) AS rule_name,
        unnest([campaign_description, success_type, primary_metric, secondary_metric]) AS found_value,
        unnest([
            campaign_description <> '',
            success_type IN ('ACQUISITION', 'ACTIVATION', 'USAGE', 'TOKENIZATION'),
            list_contains(known, primary_metric),
            secondary_metric IS NULL OR list_contains(known, secondary_metric)
        ]) AS holds
    FROM campaign_catalog, (SELECT list(metric_name) AS known FROM $known_metrics)
    WHERE measurement_category = 'Measurable' OR coalesce(primary_metric, secondary_metric) IS NOT NULL
)
