SELECT treatment_id, clnt_no,
    least(count(*) FILTER (disposition_cd = 1), 1)::INT AS email_sent,
    least(count(*) FILTER (disposition_cd = 2), 1)::INT AS email_opened,
    least(count(*) FILTER (disposition_cd = 3), 1)::INT AS email_clicked,
    least(count(*) FILTER (disposition_cd = 4), 1)::INT AS email_unsubscribed,
    least(count(*) FILTER (disposition_cd = 5), 1)::INT AS email_hardbounce,
    max(disposition_dt_tm::DATE) FILTER (disposition_cd = 1) AS email_sent_date,
    max(disposition_dt_tm::DATE) FILTER (disposition_cd = 2) AS email_opened_date,
    max(disposition_dt_tm::DATE) FILTER (disposition_cd = 3) AS email_clicked_date,
    max(disposition_dt_tm::DATE) FILTER (disposition_cd = 4) AS email_unsubscribed_date,
    max(disposition_dt_tm::DATE) FILTER (disposition_cd = 5) AS email_hardbounce_date
FROM feedback_master JOIN feedback_events USING (consumer_id_hashed, treatment_id)
GROUP BY ALL
