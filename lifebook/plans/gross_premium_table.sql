-- gross_premium_table: DuckDB reference for the job of the same name, over the landing tables as views.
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
hfold(age_buy, sex, ppp, policy_year, state, qx_d, qx_ci) AS (
  SELECT age_buy, sex, ppp, policy_year, CAST(1 AS DECIMAL(22,20)), qx_d, qx_ci FROM net WHERE policy_year = 1
  UNION ALL
  SELECT n.age_buy, n.sex, n.ppp, n.policy_year,
         CAST(f.state * CAST(1 - f.qx_d - f.qx_ci AS DECIMAL(14,12)) AS DECIMAL(22,20)), n.qx_d, n.qx_ci
  FROM hfold f JOIN net n ON n.age_buy = f.age_buy AND n.sex = f.sex AND n.ppp = f.ppp
   AND n.policy_year = f.policy_year + 1),
healthy AS (
  SELECT net.age_buy, net.sex, net.ppp, net.policy_year, net.age, net.qx_d, net.qx_ci,
         CAST(h.state AS DECIMAL(17,12)) AS lx_d,
         CAST(h.state * CAST(net.qx_d AS DECIMAL(14,12)) AS DECIMAL(17,12)) AS dx_d,
         CAST(h.state * CAST(net.qx_ci AS DECIMAL(14,12)) AS DECIMAL(17,12)) AS dx_ci
  FROM net JOIN hfold h USING (age_buy, sex, ppp, policy_year)),
flows AS (
  SELECT f.age_buy, f.sex, f.ppp, f.policy_year, f.age, h.lx_d, CAST(h.lx_d AS DOUBLE) * pow(1.035, 1 - f.policy_year) AS alive,
         (CAST(h.dx_ci AS DOUBLE) * CASE WHEN f.age < 75 THEN 1.1 ELSE 1.0 END + CAST(h.dx_d AS DOUBLE)) * pow(1.035, -f.policy_year)
           + CASE WHEN f.age = 70 THEN 0.2 * CAST(h.lx_d AS DOUBLE) * pow(1.035, 1 - f.policy_year) ELSE 0.0 END AS benefit,
         CASE WHEN f.policy_year <= f.ppp THEN CAST(f.lx AS DOUBLE) * pow(1.035, 1 - f.policy_year) ELSE 0.0 END AS due,
         CASE WHEN f.policy_year <= f.ppp THEN CAST(h.lx_d AS DOUBLE) * pow(1.035, 1 - f.policy_year) ELSE 0.0 END AS paid,
         CASE WHEN f.policy_year > f.ppp THEN 0.0 ELSE CAST(h.lx_d AS DOUBLE) * pow(1.035, 1 - f.policy_year) * (1.0 - CAST(
           CASE f.policy_year WHEN 1 THEN e.r1 WHEN 2 THEN e.r2 WHEN 3 THEN e.r3 WHEN 4 THEN e.r4 WHEN 5 THEN e.r5 ELSE e.r6_ END AS DOUBLE)) END AS kept
  FROM factors f JOIN healthy h USING (age_buy, sex, ppp, policy_year) LEFT JOIN pre_add_exp_ratio e ON f.ppp = e.ppp)
SELECT age_buy, sex, ppp, 10000 AS sum_assured, 10000.0 * sum(benefit) / sum(due) AS benefit_premium,
       10000.0 * sum(benefit) / sum(paid) - 10000.0 * sum(benefit) / sum(due) AS waiver_premium,
       10000.0 * sum(benefit) / sum(kept) - 10000.0 * sum(benefit) / sum(paid) AS expense_premium,
       10000.0 * sum(benefit) / sum(kept) AS gross_premium
FROM flows GROUP BY ALL
