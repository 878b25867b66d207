-- The outcomes of the four standard metrics, repeats and nulls included.
SELECT 'card_acquisition' AS metric_name, clnt_no, success_dt FROM $metric_card_acquisition
UNION ALL SELECT 'card_activation', clnt_no, success_dt FROM $metric_card_activation
UNION ALL SELECT 'card_usage', clnt_no, success_dt FROM $metric_card_usage
UNION ALL SELECT 'wallet_provisioning', clnt_no, success_dt FROM $metric_wallet_provisioning
