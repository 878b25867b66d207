WITH cells AS (
    SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, day, client_cnt AS n, success_cnt AS s, s / n AS r,
        [tst_grp_cd, rpt_grp_cd] AS cell
    FROM $conversion_curve_primary
    QUALIFY day = min(window_days) OVER (PARTITION BY mne, cohort)
),
overall AS (SELECT mne, cohort, sum(s) / sum(n) AS p FROM cells GROUP BY ALL),
spread AS (
    SELECT mne, cohort, p, if(count(*) = 1, 0, greatest(0,
        (sum(n * (r - p) * (r - p)) - (count(*) - 1) * p * (1 - p)) / (sum(n) - sum(n * n) / sum(n))
    )) AS t
    FROM cells JOIN overall USING (mne, cohort)
    GROUP BY mne, cohort, p
),
pairs AS (
    SELECT mne, cohort, a.n AS clients_a, a.s AS successes_a, b.n AS clients_b, b.s AS successes_b,
        if(a.r > b.r, a.cell, b.cell) AS winner, if(a.r > b.r, b.cell, a.cell) AS loser
    FROM cells a JOIN cells b USING (mne, cohort)
    WHERE a.cell < b.cell
),
found AS (FROM $discoveries WHERE significant),
won AS (SELECT mne, cohort, winner AS cell, count(*) AS wins FROM found GROUP BY ALL),
lost AS (SELECT mne, cohort, loser AS cell, count(*) AS losses FROM found GROUP BY ALL)
SELECT mne, cohort, tst_grp_cd, rpt_grp_cd, day, n AS client_cnt, s AS success_cnt,
    round(100 * (p + if(t = 0, 0, t / (t + p * (1 - p) / n)) * (r - p)), 9) AS shrunk_rate,
    rank() OVER (PARTITION BY mne, cohort ORDER BY shrunk_rate DESC)::INT AS cell_rank,
    coalesce(wins, 0) AS wins, coalesce(losses, 0) AS losses
FROM cells
JOIN spread USING (mne, cohort)
LEFT JOIN won USING (mne, cohort, cell)
LEFT JOIN lost USING (mne, cohort, cell)
