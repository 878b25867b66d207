SELECT output_name, layout, mne, count(*) AS row_cnt, sum(client_cnt)::BIGINT AS client_sum,
    sum(success_cnt)::BIGINT AS success_sum, sum(rate::DECIMAL(18, 4))::DOUBLE AS rate_sum
FROM (
    SELECT 'curves' AS output_name, mne, client_cnt, success_cnt, rate FROM $all_campaigns_analysis
    UNION ALL
    SELECT 'channel_breakdown', mne, client_cnt, success_cnt, rate FROM $channel_breakdown
) records, (VALUES ('campaign'), ('combined')) layouts(layout)
GROUP BY ALL
