WITH engagement AS (
    SELECT [email_sent, email_opened, email_clicked, email_unsubscribed] AS flags,
        [email_sent_dt, email_opened_dt, email_clicked_dt, email_unsubscribed_dt] AS dates
    FROM $email_engagement
),
recipients AS (
    SELECT DISTINCT consumer_id_hashed, treatment_id, 1 AS known FROM feedback_master WHERE clnt_no IS NOT NULL
),
feedback AS (FROM feedback_events LEFT JOIN recipients USING (consumer_id_hashed, treatment_id))
SELECT 'flags_binary' AS rule_name, count(*) AS checked,
    count(*) FILTER (len([flag FOR flag IN flags IF flag IN (0, 1)]) < 4) AS violations
FROM engagement
UNION ALL SELECT 'flag_has_date', count(*), count(*) FILTER (list_sum(flags) > list_count(dates)) FROM engagement
UNION ALL SELECT 'response_has_send', count(*), count(*) FILTER (flags[1] = 0 AND list_sum(flags) > 0) FROM engagement
UNION ALL SELECT 'recipient_known', count(*), count(*) - count(known) FROM feedback
UNION ALL SELECT 'time_present', count(*), count(*) - count(disposition_dt_tm) FROM feedback
UNION ALL
SELECT 'code_known', count(*), count(*) - count(*) FILTER (disposition_cd IN (1, 2, 3, 4, 5, 11, 12, 13, 21, 22))
FROM feedback
