-- model_point_policy_counts: DuckDB reference for the job of the same name, over the landing tables as views.
WITH pol AS (SELECT DISTINCT ON (pol_no) * FROM policy_benefit),
owner AS (
  SELECT user_id, CASE WHEN min(CASE WHEN upper(trim(sex)) = 'M' THEN 1 ELSE 0 END) = 1 THEN 'M' ELSE 'F' END AS owner_sex
  FROM policy_client GROUP BY user_id),
pmap AS (
  SELECT p.pol_no, p.user_id, coalesce(o.owner_sex, 'F') AS sex, p.ppp, p.age_buy, p.insur_code,
         coalesce(p.ppp IN (10, 15, 20, 30) AND p.age_buy IS NOT NULL AND p.age_buy >= 18 AND p.age_buy <= 70 - p.ppp, false) AS eligible
  FROM pol p LEFT JOIN owner o ON p.user_id = o.user_id),
sexes(sex) AS (VALUES ('M'), ('F')),
terms(ppp) AS (VALUES (10), (15), (20), (30)),
ages AS (SELECT CAST(range AS INTEGER) AS age_buy FROM range(18, 61)),
mp AS (SELECT a.age_buy, s.sex, t.ppp FROM sexes s, terms t, ages a WHERE a.age_buy <= 70 - t.ppp),
cnt AS (SELECT age_buy, sex, ppp, count(*) AS n FROM pmap WHERE eligible GROUP BY age_buy, sex, ppp)
SELECT mp.age_buy, mp.sex, mp.ppp, CAST(coalesce(cnt.n, 0) AS BIGINT) AS policies
FROM mp LEFT JOIN cnt ON mp.age_buy = cnt.age_buy AND mp.sex = cnt.sex AND mp.ppp = cnt.ppp
