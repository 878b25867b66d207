SELECT clnt_no::VARCHAR AS clnt_no, treatment_id, email_sent, email_opened, email_clicked, email_unsubscribed,
    email_sent_date AS email_sent_dt, email_opened_date AS email_opened_dt,
    email_clicked_date AS email_clicked_dt, email_unsubscribed_date AS email_unsubscribed_dt
FROM $email_success_extract
WHERE clnt_no IS NOT NULL
    AND treatment_id IN (SELECT tactic_id FROM $keyed_decisions WHERE contains(tactic_cell_cd, 'EM'))
