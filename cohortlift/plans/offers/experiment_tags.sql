WITH documents AS (
    SELECT DISTINCT clnt_id, tactic_id, if(json_valid(treatmt_adnl_dtl), treatmt_adnl_dtl, NULL)::JSON AS tag
    FROM offer_snapshots
),
named AS (SELECT *, unnest(json_extract(tag, '$.Experiments[*]')) AS element FROM documents),
described AS (
    SELECT clnt_id, tactic_id, element ->> '$' AS experiment,
        json_extract(
            json_extract(tag, '/' || replace(replace(experiment, '~', '~0'), '/', '~1')),
            ['$.type', '$.performance', '$.level', '$.impact', '$.method']
        ) AS found,
        [if(json_type(attribute) = 'VARCHAR', attribute ->> '$', NULL) FOR attribute IN found] AS texts
    FROM named
    WHERE json_type(element) = 'VARCHAR'
)
SELECT DISTINCT clnt_id, tactic_id, experiment, texts[1] AS exp_type, texts[2] AS exp_performance,
    texts[3] AS exp_level, texts[4] AS exp_impact, texts[5] AS exp_method
FROM described
