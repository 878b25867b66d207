-- The catalog rows that can be measured.
WITH known AS (SELECT metric_name FROM $known_metrics)
FROM campaign_catalog
WHERE primary_metric IN (FROM known) AND (secondary_metric IS NULL OR secondary_metric IN (FROM known))
