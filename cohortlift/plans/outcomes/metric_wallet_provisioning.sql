SELECT DISTINCT nullif(regexp_replace(trim(substr(clnt_crd_no, 7, 9), ' '), '^0+(.)', '\1', 's'), '') AS clnt_no,
    txn_dt AS success_dt
FROM auth_log
WHERE amt1 = 0 AND srvc_cd = 36 AND pos_entr_mode_cd_non_emv = '000'
    AND clnt_crd_no LIKE '90000%' AND visa_dr_crd_no LIKE '90009%' AND left(tokn_reqstr_id, 1) > '0'
    AND tokn_reqstr_id IN (SELECT token_id FROM token_requestors WHERE token_wallet_ind = 'Y')
