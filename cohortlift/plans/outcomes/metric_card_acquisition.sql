SELECT clnt_no, iss_dt AS success_dt FROM $issued_cards
