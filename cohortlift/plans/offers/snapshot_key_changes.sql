WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY effectdate DESC) AS age FROM offer_snapshots)
SELECT clnt_id, offr_id, CASE WHEN max(age) = 1 THEN 'NEWER_ONLY' WHEN min(age) = 2 THEN 'OLDER_ONLY' ELSE 'BOTH' END
        AS presence,
    count(*) FILTER (age = 1) AS newer_rows, count(*) FILTER (age = 2) AS older_rows
FROM aged
WHERE age <= 2 AND EXISTS (FROM aged WHERE age = 2)
GROUP BY ALL
