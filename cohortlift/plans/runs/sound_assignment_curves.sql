-- All curves as they would be without the assignments that lack a client or a positive window.
WITH assignments AS (FROM main.assignments WHERE trim(tactic_evnt_id, ' ') <> '' AND treatmt_end_dt > treatmt_strt_dt)
FROM $all_campaigns_analysis
