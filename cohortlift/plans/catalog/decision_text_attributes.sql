WITH names(attribute) AS (
    VALUES ('Payroll Ind'), ('App Ind'), ('Last Visit'), ('Risk_Band'), ('Contact_Path'), ('Note')
),
found AS (
    SELECT substr(tactic_id, 8, 3) AS mne, attribute,
        instr(' ' || tactic_decisn_vrb_info, ' ' || attribute || ':') AS marker_at,
        substr(tactic_decisn_vrb_info, marker_at + length(attribute) + 1) AS rest
    FROM assignments, names
)
SELECT mne, attribute,
    trim(regexp_replace(rest, ' (Payroll Ind|App Ind|Last Visit|Risk_Band|Contact_Path|Note):.*', '', 's'), ' ')
        AS attr_value,
    count(*) AS row_cnt
FROM found
WHERE marker_at > 0
GROUP BY ALL
