-- book_projection_restart: DuckDB reference for the job of the same name, over the landing tables as views.
WITH RECURSIVE sexes(sex) AS (VALUES ('M'), ('F')),
terms(ppp) AS (VALUES (10), (15), (20), (30)),
ages AS (SELECT CAST(range AS INTEGER) AS age_buy FROM range(18, 61)),
mp AS (SELECT a.age_buy, s.sex, t.ppp FROM sexes s, terms t, ages a WHERE a.age_buy <= 70 - t.ppp),
grid AS (
  SELECT mp.age_buy, 75 AS nursing_age, mp.sex, 106 AS t_age, mp.ppp, 106 - mp.age_buy AS bpp,
         CAST(0.035 AS DECIMAL(6,4)) AS interest_rate, 10000 AS sa,
         CAST(y.range AS INTEGER) AS policy_year, mp.age_buy + CAST(y.range AS INTEGER) - 1 AS age
  FROM mp, range(1, 107) y WHERE y.range <= 106 - mp.age_buy),
flags AS (
  SELECT *, CASE WHEN policy_year <= ppp THEN 1 ELSE 0 END AS ppp_,
         CASE WHEN policy_year <= bpp THEN 1 ELSE 0 END AS bpp_ FROM grid),
rates AS (
  SELECT f.*,
    CAST(CASE WHEN f.bpp_ = 1 THEN CAST((CASE WHEN f.age <= 105 THEN (CASE WHEN f.sex = 'M' THEN m.cl1 ELSE m.cl2 END) ELSE CAST(0 AS DECIMAL(10,8)) END) * CAST(1 AS DECIMAL(6,4)) AS DECIMAL(17,12)) ELSE 0 END AS DECIMAL(17,12)) AS qx,
    CAST(CASE WHEN f.bpp_ = 1 THEN (CASE WHEN f.age <= 105 THEN (CASE WHEN f.sex = 'M' THEN d.k_male ELSE d.k_female END) ELSE 0 END) ELSE 0 END AS DECIMAL(17,12)) AS kx,
    CAST(CASE WHEN f.bpp_ = 1 THEN (CASE WHEN f.sex = 'M' THEN d.male ELSE d.female END) ELSE 0 END AS DECIMAL(17,12)) AS qx_ci
  FROM flags f JOIN mort_10_13 m ON f.age = m.age JOIN dd_table d ON f.age = d.age),
net AS (
  SELECT *, CAST(CASE WHEN bpp_ = 1 THEN (CASE WHEN age = 105 THEN CAST(qx - qx_ci AS DECIMAL(17,12)) ELSE CAST(qx * (1 - kx) AS DECIMAL(17,12)) END) ELSE 0 END AS DECIMAL(17,12)) AS qx_d
  FROM rates),
fold(age_buy, sex, ppp, policy_year, state, qx) AS (
  SELECT age_buy, sex, ppp, policy_year, CAST(1 AS DECIMAL(22,20)), qx FROM net WHERE policy_year = 1
  UNION ALL
  SELECT n.age_buy, n.sex, n.ppp, n.policy_year,
         CAST(f.state * CAST(1 - f.qx AS DECIMAL(14,12)) AS DECIMAL(22,20)), n.qx
  FROM fold f JOIN net n ON n.age_buy = f.age_buy AND n.sex = f.sex AND n.ppp = f.ppp
   AND n.policy_year = f.policy_year + 1),
factors AS (
  SELECT net.age_buy, net.nursing_age, net.sex, net.t_age, net.ppp, net.bpp, net.interest_rate, net.sa,
         net.policy_year, net.age, net.ppp_, net.bpp_, net.qx, net.kx, net.qx_ci, net.qx_d,
         CAST(fold.state AS DECIMAL(17,12)) AS lx
  FROM net JOIN fold USING (age_buy, sex, ppp, policy_year)),
pol AS (SELECT DISTINCT ON (pol_no) * FROM policy_benefit),
owner AS (
  SELECT user_id, CASE WHEN min(CASE WHEN upper(trim(sex)) = 'M' THEN 1 ELSE 0 END) = 1 THEN 'M' ELSE 'F' END AS owner_sex
  FROM policy_client GROUP BY user_id),
pmap AS (
  SELECT p.pol_no, p.user_id, coalesce(o.owner_sex, 'F') AS sex, p.ppp, p.age_buy, p.insur_code,
         coalesce(p.ppp IN (10, 15, 20, 30) AND p.age_buy IS NOT NULL AND p.age_buy >= 18 AND p.age_buy <= 70 - p.ppp, false) AS eligible
  FROM pol p LEFT JOIN owner o ON p.user_id = o.user_id)
SELECT p.pol_no, f.policy_year, f.age, f.ppp_, f.bpp_, f.qx, f.kx, f.qx_ci, f.qx_d, f.lx
FROM pmap p JOIN factors f ON p.age_buy = f.age_buy AND p.sex = f.sex AND p.ppp = f.ppp
WHERE p.eligible
