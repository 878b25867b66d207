SELECT lob, mne, campaign_description, measurement_category,
    row_number() OVER (ORDER BY lob NULLS LAST, mne)::INT AS sort_pos,
    CASE WHEN measurement_category = 'Measurable'
        THEN row_number() OVER (PARTITION BY measurement_category ORDER BY lob NULLS LAST, mne)::INT
    END AS measurable_pos
FROM campaign_catalog
