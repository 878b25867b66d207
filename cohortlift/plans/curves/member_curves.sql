-- The curves of a relation `members` that the enclosing query defines. Its columns are the keys of the curve, then
-- window_days and event_day. Rates are exact to four decimals, with halves going to the even digit.
WITH keyed AS (
    SELECT struct_pack(*COLUMNS(* EXCLUDE (window_days, event_day))) AS curve, window_days, event_day
    FROM members
    WHERE COLUMNS(* EXCLUDE (window_days, event_day)) IS NOT NULL
),
sized AS (
    SELECT curve, count(*) AS client_cnt, coalesce(quantile_disc(window_days, 0.5), 90)::INT AS window_days,
        coalesce(list(event_day) FILTER (event_day >= 0), []) AS event_days
    FROM keyed
    GROUP BY curve
),
daily AS (
    SELECT curve, day, window_days, client_cnt, len([event FOR event IN event_days IF event <= day]) AS success_cnt
    FROM (SELECT *, unnest(range(window_days + 1))::INT AS day FROM sized)
)
SELECT curve.*, day, window_days, client_cnt, success_cnt,
    round_even(1000000 * success_cnt / client_cnt, 0) / 10000 AS rate
FROM daily
