WITH paid AS (SELECT DISTINCT clnt_no, tactic_id, fulfillment_flag FROM $fulfillment_extract),
counts AS (
    SELECT mne, count(*) AS total_clients, count(*) FILTER (targeted) AS email_targeted,
        count(*) FILTER (targeted AND email_sent = 1) AS sent,
        count(*) FILTER (targeted AND email_sent = 1 AND email_opened = 1) AS opened,
        count(*) FILTER (targeted AND email_sent = 1 AND email_clicked = 1) AS clicked,
        count(fulfillment_flag) AS fulfilled
    FROM (SELECT *, contains(tactic_cell_cd, 'EM') AS targeted FROM $emailed_assignments) a
    LEFT JOIN paid USING (clnt_no, tactic_id)
    GROUP BY mne
)
SELECT mne, total_clients, email_targeted,
    sent AS email_sent, 100 * sent / greatest(email_targeted, 1) AS email_sent_rate,
    opened AS email_opened, 100 * opened / greatest(sent, 1) AS email_open_rate,
    clicked AS email_clicked, 100 * clicked / greatest(sent, 1) AS email_click_rate,
    fulfilled, 100 * fulfilled / total_clients AS fulfillment_rate
FROM counts
