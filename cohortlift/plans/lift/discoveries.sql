-- The tested pairs, and whether each is significant by the Benjamini-Hochberg procedure at 5%.
SELECT * EXCLUDE (passes), coalesce(p_value <= max(p_value) FILTER (passes) OVER (), false) AS significant
FROM (SELECT *, p_value <= 0.05 * cume_dist() OVER (ORDER BY p_value) AS passes FROM $tested_pairs)
