-- claims_by_region: DuckDB reference for the job of the same name, over the landing tables as views.
WITH dc AS (SELECT DISTINCT * FROM claim_info), cleaned AS (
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
  FROM cleaned GROUP BY user_id)
SELECT d.direction, d.province, CAST(count(*) AS BIGINT) AS claims, CAST(sum(claim_mnt) AS DECIMAL(26,4)) AS net_amount
FROM dc c JOIN client_dim d ON c.user_id = d.user_id
GROUP BY d.direction, d.province
