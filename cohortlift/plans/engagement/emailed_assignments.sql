-- Each measured assignment with its email engagement, which is null without feedback.
SELECT a.*, e.* EXCLUDE (clnt_no, treatment_id)
FROM $measured_assignments a LEFT JOIN $email_engagement e ON e.clnt_no = a.clnt_no AND e.treatment_id = a.tactic_id
