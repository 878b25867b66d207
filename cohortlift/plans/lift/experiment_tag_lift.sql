WITH tags AS (SELECT DISTINCT clnt_id::VARCHAR AS clnt_no, tactic_id, experiment FROM $experiment_tags),
sides AS (
    SELECT mne, experiment, is_test, 1 AS clients, success_flag AS successes
    FROM $sided_successes s JOIN tags USING (clnt_no, tactic_id)
)
FROM $side_lift
