WITH sides AS (
    SELECT mne, metric_name, metric_name = primary_metric AS is_primary,
        grp_role = 'treatment' AS is_test, 1 AS clients, (event_day IS NOT NULL)::INT AS successes
    FROM $every_metric_successes s JOIN campaign_catalog USING (mne) JOIN $arm_roles r USING (mne, tst_grp_cd)
)
FROM $side_lift
