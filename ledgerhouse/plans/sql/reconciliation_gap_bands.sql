WITH pairs AS (
    SELECT s.amount AS a, t.amount AS b, greatest(s.amount, t.amount) AS hi, least(s.amount, t.amount) AS lo,
           coalesce(s.operation_type = t.operation_type, true) AND coalesce(s.operation_date = t.operation_date, true) AS alone
    FROM tb_operations_source s JOIN tb_operations_target t USING (id)),
-- The bounds stand for gaps rounded to 4 decimals.
gaps AS (
    SELECT *, abs(100 * (hi - lo)::DOUBLE / nullif(hi, 0)::DOUBLE) AS gap FROM pairs),
banded AS (
    SELECT alone, CASE WHEN (a IS NULL) <> (b IS NULL) THEN 'one_null' WHEN a = b THEN 'equal' WHEN gap IS NULL THEN 'undefined'
        WHEN gap < 0.09995 THEN 'under_0.1' WHEN gap < 0.39995 THEN 'under_0.4' WHEN gap < 0.99995 THEN 'under_1' ELSE 'at_least_1' END AS band
    FROM gaps),
bands AS (SELECT unnest(['one_null', 'equal', 'undefined', 'under_0.1', 'under_0.4', 'under_1', 'at_least_1']) AS band)
SELECT bands.band, count(alone) AS ids, count(*) FILTER (alone) AS no_other_diff
FROM bands LEFT JOIN banded ON banded.band = bands.band GROUP BY bands.band
