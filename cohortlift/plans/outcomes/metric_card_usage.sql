SELECT clnt_no, txn_dt AS success_dt, amt1 FROM $debit_transactions
