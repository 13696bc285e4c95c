-- product_mix_by_year: DuckDB reference for the job of the same name, over the landing tables as views.
WITH bought AS (SELECT *, (CASE WHEN regexp_full_match(buy_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(buy_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(buy_datetime, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(buy_datetime, '%Y/%m/%d %H:%M') AS DATE) WHEN regexp_full_match(buy_datetime, '[0-9]{8}') THEN CAST(try_strptime(buy_datetime, '%Y%m%d') AS DATE) END) AS purchase FROM (SELECT DISTINCT ON (pol_no) * FROM policy_benefit)),
purchased AS (SELECT * FROM bought WHERE purchase IS NOT NULL)
SELECT CAST(year(purchase) AS INTEGER) AS purchase_year, insur_code, ppp, CAST(count(*) AS BIGINT) AS policies
FROM purchased GROUP BY 1, 2, 3
