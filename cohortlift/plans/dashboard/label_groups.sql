SELECT c.*, campaign_description AS campaign_name, coalesce(arm.grp_label, c.tst_grp_cd) AS arm_label,
    coalesce(segment.grp_label, c.rpt_grp_cd) AS segment_label, r.grp_role
FROM $conversion_curve_primary c
JOIN campaign_catalog ON campaign_catalog.mne = c.mne
JOIN $arm_roles r ON r.mne = c.mne AND r.tst_grp_cd = c.tst_grp_cd
LEFT JOIN group_labels arm ON arm.mne = c.mne AND arm.grp_field = 'TST_GRP_CD' AND arm.grp_cd = c.tst_grp_cd
LEFT JOIN group_labels segment
    ON segment.mne = c.mne AND segment.grp_field = 'RPT_GRP_CD' AND segment.grp_cd = c.rpt_grp_cd
