-- Purchases, refunds and cash back with the debit card.
FROM $keyed_transactions
WHERE srvc_cd = 36 AND amt1 > 0 AND (txn_tp IN (10, 13) AND msg_tp = '0210' OR txn_tp = 12 AND msg_tp = '0220')
