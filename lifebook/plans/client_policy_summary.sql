-- client_policy_summary: DuckDB reference for the job of the same name, over the landing tables as views.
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
  FROM cleaned GROUP BY user_id), spol AS (SELECT DISTINCT ON (pol_no) * FROM policy_benefit),
ssur AS (SELECT DISTINCT ON (pol_no) pol_no, elapse_date FROM policy_surrender),
status AS (
  SELECT p.pol_no, p.user_id,
         CAST(CASE WHEN s.pol_no IS NOT NULL THEN 0 ELSE p.pol_flag END AS SMALLINT) AS pol_flag,
         CASE WHEN s.pol_no IS NOT NULL AND s.elapse_date IS NOT NULL THEN (CASE WHEN regexp_full_match(s.elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.elapse_date, '%Y-%m-%d') AS DATE) END)
              ELSE (CASE WHEN regexp_full_match(p.elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(p.elapse_date, '%Y-%m-%d') AS DATE) END) END AS elapse_date
  FROM spol p LEFT JOIN ssur s ON p.pol_no = s.pol_no),
p AS (SELECT user_id, count(*) AS policies, sum(CASE WHEN pol_flag = 1 THEN 1 ELSE 0 END) AS in_force FROM status GROUP BY user_id),
c AS (SELECT user_id, count(*) AS claims, CAST(sum(claim_mnt) AS DECIMAL(26,4)) AS net FROM dc GROUP BY user_id)
SELECT d.user_id, CAST(coalesce(p.policies, 0) AS BIGINT) AS policies, CAST(coalesce(p.in_force, 0) AS BIGINT) AS in_force,
       CAST(coalesce(c.claims, 0) AS BIGINT) AS claims, c.net AS net_claim_amount
FROM client_dim d LEFT JOIN p ON d.user_id = p.user_id LEFT JOIN c ON d.user_id = c.user_id
