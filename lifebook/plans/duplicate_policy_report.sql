-- duplicate_policy_report: DuckDB reference for the job of the same name, over the landing tables as views.
WITH v AS (
  SELECT pol_no, count(*) AS n FROM policy_benefit
  GROUP BY pol_no, user_id, ppp, age_buy, buy_datetime, insur_name, insur_code, pol_flag, elapse_date)
SELECT pol_no, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical FROM v GROUP BY pol_no HAVING sum(n) > 1
