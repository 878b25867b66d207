-- The primary successes of assignments that have an arm, with their side.
SELECT s.*, grp_role, grp_role = 'treatment' AS is_test
FROM $primary_successes s JOIN $arm_roles r USING (mne, tst_grp_cd)
