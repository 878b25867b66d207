WITH recent AS (FROM $measured_assignments WHERE treatmt_strt_dt > DATE '2025-06-01')
SELECT DISTINCT md5(p.clnt_no) AS clnt_no, p.tactic_id, a.treatmt_strt_dt AS metric1, b.addnl_decisn_data1 AS metric2
FROM recent p
LEFT JOIN recent a ON a.clnt_no = p.clnt_no AND a.tactic_id = p.tactic_id
LEFT JOIN recent b ON b.clnt_no = p.clnt_no AND b.tactic_id = p.tactic_id
