WITH deployed AS (
    SELECT substr(tactic_id, 8, 3) AS mne, count(*) AS row_cnt FROM assignments WHERE tactic_id IS NOT NULL GROUP BY 1
)
SELECT mne, 'ASSIGNMENTS_ONLY' AS found_in, row_cnt, NULL::VARCHAR AS campaign_description
FROM deployed ANTI JOIN campaign_catalog USING (mne)
UNION ALL
SELECT mne, 'CATALOG_ONLY', 0, campaign_description FROM campaign_catalog ANTI JOIN deployed USING (mne)
