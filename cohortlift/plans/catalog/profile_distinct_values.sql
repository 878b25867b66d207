SELECT field_name, row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, field_value)::INT AS sort_pos,
    field_value, count(*) AS row_cnt, count(*) OVER (PARTITION BY field_name) AS distinct_cnt
FROM (
    SELECT 'addnl_decisn_data1' AS field_name, addnl_decisn_data1 AS field_value FROM assignments
    UNION ALL SELECT 'addnl_decisn_data2', addnl_decisn_data2 FROM assignments
    UNION ALL SELECT 'addnl_decisn_data3', addnl_decisn_data3 FROM assignments
    UNION ALL SELECT 'treatmt_adnl_dtl', treatmt_adnl_dtl FROM offer_snapshots
)
WHERE field_value IS NOT NULL
GROUP BY field_name, field_value
QUALIFY sort_pos <= 50
