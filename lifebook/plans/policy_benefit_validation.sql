-- policy_benefit_validation: DuckDB reference for the job of the same name, over the landing tables as views.
WITH clients AS (SELECT DISTINCT user_id FROM policy_client),
numbered AS (
  SELECT b.*, row_number() OVER (PARTITION BY b.pol_no, b.user_id, b.ppp, b.age_buy, b.buy_datetime, b.insur_name, b.insur_code, b.pol_flag, b.elapse_date) AS copy,
         c.user_id IS NOT NULL AS known, (CASE WHEN regexp_full_match(b.buy_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(b.buy_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(b.buy_datetime, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(b.buy_datetime, '%Y/%m/%d %H:%M') AS DATE) WHEN regexp_full_match(b.buy_datetime, '[0-9]{8}') THEN CAST(try_strptime(b.buy_datetime, '%Y%m%d') AS DATE) END) AS pd
  FROM policy_benefit b LEFT JOIN clients c ON b.user_id = c.user_id)
SELECT pol_no,
       CASE WHEN copy > 1 THEN 'repeat'
            WHEN ppp IS NULL OR ppp NOT IN (10, 15, 20, 30) THEN 'bad_term'
            WHEN age_buy IS NULL OR age_buy < 18 OR age_buy > 70 - ppp THEN 'bad_age'
            WHEN pd IS NULL THEN 'bad_buy_time'
            WHEN NOT known THEN 'unknown_client' END AS reason
FROM numbered
