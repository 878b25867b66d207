SELECT row_number() OVER (ORDER BY row_cnt DESC, mne NULLS LAST)::INT AS sort_pos, mne, row_cnt
FROM (
    SELECT substr(tactic_id, 8, 3) AS mne, count(*) AS row_cnt
    FROM assignments
    WHERE year(evnt_strt_dt) = 2025
    GROUP BY mne
)
QUALIFY sort_pos <= 50
