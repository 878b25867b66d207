SELECT s.* EXCLUDE (metric),
    coalesce(email_sent, 0) AS email_sent, coalesce(email_opened, 0) AS email_opened,
    coalesce(email_clicked, 0) AS email_clicked, coalesce(email_unsubscribed, 0) AS email_unsubscribed,
    email_sent_dt, email_opened_dt, email_clicked_dt, email_unsubscribed_dt
FROM $primary_successes s LEFT JOIN $email_engagement e ON e.clnt_no = s.clnt_no AND e.treatment_id = s.tactic_id
