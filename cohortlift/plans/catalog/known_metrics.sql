-- The standard metrics, with the table and the date field of each.
FROM (
    VALUES ('card_acquisition', 'cards', 'iss_dt'), ('card_activation', 'cards', 'actv_dt'),
        ('card_usage', 'card_txns', 'txn_dt'), ('wallet_provisioning', 'auth_log', 'txn_dt')
) known(metric_name, source_table, date_field)
