-- surrender_stream_monthly_counts: DuckDB reference for the job of the same name, over the landing tables as views.
WITH m AS (SELECT DISTINCT pol_no, CAST(date_trunc('month', (CASE WHEN regexp_full_match(elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(elapse_date, '%Y-%m-%d') AS DATE) END)) AS DATE) AS month FROM policy_surrender)
SELECT month, CAST(count(*) AS BIGINT) AS surrenders FROM m WHERE month IS NOT NULL GROUP BY month
