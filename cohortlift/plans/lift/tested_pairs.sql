-- The rows of a relation `pairs` that the enclosing query defines, with the p-value of their pooled z-test. The normal
-- density is integrated by Simpson's rule; beyond a score of 9 nothing is left of it.
SELECT * EXCLUDE (pooled, variance, z),
    greatest(0, 1 - sqrt(2 / pi()) * z / 3000 * list_sum(
        [if(i IN (0, 1000), 1, 2 + 2 * (i % 2)) * exp(-pow(z * i / 1000, 2) / 2) FOR i IN range(1001)]
    )) AS p_value
FROM (
    SELECT *, (successes_a + successes_b) / (clients_a + clients_b) AS pooled,
        pooled * (1 - pooled) * (1 / clients_a + 1 / clients_b) AS variance,
        if(variance = 0, 0, least(abs(successes_a / clients_a - successes_b / clients_b) / sqrt(variance), 9)) AS z
    FROM pairs
)
