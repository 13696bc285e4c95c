-- age_at_purchase_check: DuckDB reference for the job of the same name, over the landing tables as views.
WITH bought AS (SELECT *, (CASE WHEN regexp_full_match(buy_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(buy_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(buy_datetime, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(buy_datetime, '%Y/%m/%d %H:%M') AS DATE) WHEN regexp_full_match(buy_datetime, '[0-9]{8}') THEN CAST(try_strptime(buy_datetime, '%Y%m%d') AS DATE) END) AS purchase FROM (SELECT DISTINCT ON (pol_no) * FROM policy_benefit)),
purchased AS (SELECT * FROM bought WHERE purchase IS NOT NULL), cleaned AS (
  SELECT user_id, NULLIF(trim(name), '') AS name, upper(NULLIF(trim(id_card), '')) AS id_card,
         NULLIF(trim(phone), '') AS phone,
         CASE WHEN upper(trim(sex)) IN ('M', 'F') THEN upper(trim(sex)) END AS sex,
         (CASE WHEN regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(birthday), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(birthday), '[0-9]{8}') THEN CAST(try_strptime(trim(birthday), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(birthday), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(trim(birthday), '%Y/%m/%d') AS DATE) END) AS birthday,
         NULLIF(trim(province), '') AS province, NULLIF(trim(city), '') AS city,
         NULLIF(trim(direction), '') AS direction, income
  FROM policy_client),
client_dim AS (
  SELECT user_id, max(name) AS name, max(id_card) AS id_card, max(phone) AS phone, max(sex) AS sex,
         max(birthday) AS birthday, max(province) AS province, max(city) AS city,
         max(direction) AS direction, max(income) AS income
  FROM cleaned GROUP BY user_id),
j AS (SELECT p.pol_no, p.user_id, p.age_buy, CAST(((year(p.purchase) - year(d.birthday)) - CASE WHEN d.birthday + to_years(CAST(year(p.purchase) - year(d.birthday) AS INTEGER)) > p.purchase THEN 1 ELSE 0 END) AS INTEGER) AS computed_age
      FROM purchased p JOIN client_dim d ON p.user_id = d.user_id
      WHERE p.age_buy IS NOT NULL AND d.birthday IS NOT NULL)
SELECT pol_no, user_id, age_buy, computed_age FROM j WHERE age_buy <> computed_age
