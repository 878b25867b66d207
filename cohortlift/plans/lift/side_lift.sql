-- The lift statistics of a relation `sides` that the enclosing query defines. Its columns are the keys of the
-- comparison, then is_test, clients and successes.
WITH totals AS (
    SELECT struct_pack(*COLUMNS(* EXCLUDE (is_test, clients, successes))) AS comparison,
        sum(if(is_test, clients, 0))::BIGINT AS test_clients, sum(if(is_test, successes, 0))::BIGINT AS test_successes,
        sum(if(is_test, 0, clients))::BIGINT AS ctrl_clients, sum(if(is_test, 0, successes))::BIGINT AS ctrl_successes
    FROM sides
    GROUP BY ALL
),
shares AS (
    SELECT *, test_successes / nullif(test_clients, 0) AS p, ctrl_successes / nullif(ctrl_clients, 0) AS q,
        100 * 1.959963984540054 * sqrt(p * (1 - p) / test_clients + q * (1 - q) / ctrl_clients) AS margin
    FROM totals
)
SELECT comparison.*, test_clients, test_successes, 100 * p AS test_rate, ctrl_clients, ctrl_successes,
    100 * q AS ctrl_rate, test_rate - ctrl_rate AS abs_lift, abs_lift - margin AS ci_lower,
    abs_lift + margin AS ci_upper, ci_lower > 0 OR ci_upper < 0 AS significant
FROM shares
