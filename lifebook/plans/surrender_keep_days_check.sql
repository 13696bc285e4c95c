-- surrender_keep_days_check: DuckDB reference for the job of the same name, over the landing tables as views.
WITH s AS (
  SELECT DISTINCT * FROM policy_surrender),
c AS (SELECT pol_no, keep_days, CAST(datediff('day', (CASE WHEN regexp_full_match(substr(buy_datetime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(buy_datetime, 1, 10), '%Y-%m-%d') AS DATE) END), (CASE WHEN regexp_full_match(elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(elapse_date, '%Y-%m-%d') AS DATE) END)) AS INTEGER) AS computed_days FROM s)
SELECT pol_no, keep_days, computed_days, CAST(keep_days - computed_days AS INTEGER) AS difference
FROM c WHERE keep_days IS NULL OR computed_days IS NULL OR keep_days <> computed_days
