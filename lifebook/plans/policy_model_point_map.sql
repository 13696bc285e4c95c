-- policy_model_point_map: DuckDB reference for the job of the same name, over the landing tables as views.
WITH pol AS (SELECT DISTINCT ON (pol_no) * FROM policy_benefit),
owner AS (
  SELECT user_id, CASE WHEN min(CASE WHEN upper(trim(sex)) = 'M' THEN 1 ELSE 0 END) = 1 THEN 'M' ELSE 'F' END AS owner_sex
  FROM policy_client GROUP BY user_id),
pmap AS (
  SELECT p.pol_no, p.user_id, coalesce(o.owner_sex, 'F') AS sex, p.ppp, p.age_buy, p.insur_code,
         coalesce(p.ppp IN (10, 15, 20, 30) AND p.age_buy IS NOT NULL AND p.age_buy >= 18 AND p.age_buy <= 70 - p.ppp, false) AS eligible
  FROM pol p LEFT JOIN owner o ON p.user_id = o.user_id)
SELECT pol_no, user_id, sex, ppp, age_buy, insur_code, eligible FROM pmap
