WITH paid AS (SELECT clnt_no, tactic_id, min(fulfillment_dt) AS paid_dt FROM $fulfillment_extract GROUP BY ALL),
journeys AS (
    SELECT mne,
        list_sort([
            (email_sent_dt, 1, 'SENT'), (email_opened_dt, 2, 'OPENED'), (email_clicked_dt, 3, 'CLICKED'),
            (email_unsubscribed_dt, 4, 'UNSUBSCRIBED'), (first_success_dt, 5, 'CONVERTED'), (paid_dt, 6, 'FULFILLED')
        ]) AS steps,
        array_to_string(['DECIDED'] || [step[3] FOR step IN steps IF step[1] IS NOT NULL], '>') AS journey
    FROM $enrich_engagement e LEFT JOIN paid USING (clnt_no, tactic_id)
    WHERE contains(tactic_cell_cd, 'EM')
)
SELECT mne, journey, count(*) AS client_cnt, 100 * count(*) / sum(count(*)) OVER (PARTITION BY mne) AS share
FROM journeys
GROUP BY mne, journey
