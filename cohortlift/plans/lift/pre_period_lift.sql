WITH sides AS (
    SELECT mne, grp_role = 'treatment' AS is_test, 1 AS clients,
        (EXISTS (
            FROM $all_outcomes o
            WHERE o.metric_name = primary_metric AND o.clnt_no = a.clnt_no
                AND treatmt_strt_dt - o.success_dt BETWEEN 1 AND 30
        ))::INT AS successes
    FROM $prepare_assignments a JOIN $measured_campaigns c USING (mne) JOIN $arm_roles r USING (mne, tst_grp_cd)
),
shares AS (
    SELECT *, test_rate / 100 AS p, test_clients AS m, ctrl_rate / 100 AS q, ctrl_clients AS n,
        1.959963984540054::DOUBLE AS z
    FROM $side_lift
),
wilson AS (
    SELECT *,
        [(2 * m * p + z * z + s * z * sqrt(z * z + 4 * m * p * (1 - p))) / (2 * (m + z * z)) FOR s IN [-1, 1]] AS ps,
        [(2 * n * q + z * z + s * z * sqrt(z * z + 4 * n * q * (1 - q))) / (2 * (n + z * z)) FOR s IN [-1, 1]] AS qs
    FROM shares
),
newcombe AS (
    SELECT mne, test_clients, test_successes, test_rate, ctrl_clients, ctrl_successes, ctrl_rate, abs_lift,
        abs_lift - 100 * sqrt((p - ps[1]) ** 2 + (qs[2] - q) ** 2) AS ci_lower,
        abs_lift + 100 * sqrt((ps[2] - p) ** 2 + (q - qs[1]) ** 2) AS ci_upper
    FROM wilson
)
SELECT *, ci_lower > 0 OR ci_upper < 0 AS significant FROM newcombe
