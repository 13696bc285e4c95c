-- surrender_rate_by_income_band: DuckDB reference for the job of the same name, over the landing tables as views.
WITH pol AS (SELECT DISTINCT ON (pol_no) pol_no, user_id, ppp FROM policy_benefit),
sur AS (SELECT DISTINCT pol_no FROM policy_surrender),
cl AS (SELECT user_id, max(income) AS income FROM policy_client GROUP BY user_id)
SELECT CAST(floor(cl.income / 20000) * 20000 AS INTEGER) AS income_band, pol.ppp,
       CAST(count(*) AS BIGINT) AS policies, CAST(count(sur.pol_no) AS BIGINT) AS surrendered,
       CAST(count(sur.pol_no) AS DOUBLE) / count(*) AS surrender_rate
FROM pol LEFT JOIN sur ON pol.pol_no = sur.pol_no LEFT JOIN cl ON pol.user_id = cl.user_id
GROUP BY 1, 2
