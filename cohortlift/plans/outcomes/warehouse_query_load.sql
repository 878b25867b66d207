FROM $metric_wallet_provisioning
WHERE clnt_no IN (
    SELECT regexp_replace(trim(tactic_evnt_id, ' '), '^0+(.)', '\1', 's')
    FROM assignments
    WHERE substr(tactic_id, 8, 3) = 'KWL'
)
