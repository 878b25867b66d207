SELECT clnt_no, actv_dt AS success_dt FROM $issued_cards
