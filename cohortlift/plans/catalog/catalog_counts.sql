SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY campaign_cnt DESC, dim_value NULLS LAST)::INT AS sort_pos
FROM (
    SELECT 'LOB' AS dimension, lob AS dim_value, count(*) AS campaign_cnt FROM campaign_catalog GROUP BY lob
    UNION ALL
    SELECT 'CAMPAIGN_CATEGORY', campaign_category, count(*) FROM campaign_catalog GROUP BY campaign_category
)
