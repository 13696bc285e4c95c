-- book_cash_flow_projection: DuckDB reference for the job of the same name, over the landing tables as views.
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
dated AS (
  SELECT p.*, (CASE WHEN regexp_full_match(p.buy_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(p.buy_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(p.buy_datetime, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(p.buy_datetime, '%Y/%m/%d %H:%M') AS DATE) WHEN regexp_full_match(p.buy_datetime, '[0-9]{8}') THEN CAST(try_strptime(p.buy_datetime, '%Y%m%d') AS DATE) END) AS purchase,
         s.pol_no IS NOT NULL OR p.pol_flag = 0 AS terminated,
         CASE WHEN s.elapse_date IS NOT NULL THEN CASE WHEN regexp_full_match(s.elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.elapse_date, '%Y-%m-%d') AS DATE) END
              ELSE CASE WHEN regexp_full_match(p.elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(p.elapse_date, '%Y-%m-%d') AS DATE) END END AS term,
         d.pol_no IS NOT NULL AS registered,
         CASE WHEN regexp_full_match(d.death_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d.death_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(d.death_date, '[0-9]{8}') THEN CAST(try_strptime(d.death_date, '%Y%m%d') AS DATE) END AS death
  FROM (SELECT DISTINCT ON (pol_no) * FROM policy_benefit) p
  LEFT JOIN (SELECT DISTINCT ON (pol_no) pol_no, elapse_date FROM policy_surrender) s USING (pol_no)
  LEFT JOIN (SELECT DISTINCT ON (pol_no) pol_no, death_date FROM death_register) d USING (pol_no)),
lives AS (
  SELECT pol_no, user_id, insur_code, ppp, age_buy, purchase,
         CASE WHEN registered AND (NOT terminated OR death <= term) THEN death WHEN terminated THEN term END AS ended,
         registered AND (NOT terminated OR death <= term) AS died
  FROM dated
  WHERE purchase IS NOT NULL AND (NOT terminated OR coalesce(term >= purchase, false))
    AND (NOT registered OR coalesce(death >= purchase, false))),
owner AS (
  SELECT user_id, CASE WHEN min(CASE WHEN upper(trim(sex)) = 'M' THEN 1 ELSE 0 END) = 1 THEN 'M' ELSE 'F' END AS sex
  FROM policy_client GROUP BY user_id),
eligible AS (
  SELECT l.*, coalesce(o.sex, 'F') AS sex FROM lives l LEFT JOIN owner o USING (user_id)
  WHERE l.ppp IN (10, 15, 20, 30) AND l.age_buy BETWEEN 18 AND 70 - l.ppp AND l.purchase <= DATE '2025-06-30'),
cover AS (SELECT DISTINCT ON (pol_no) pol_no, sum_assured FROM policy_cover),
held AS (
  SELECT e.*, CAST(coalesce(c.sum_assured, 10000) AS DOUBLE) AS s, CAST(date_diff('year', purchase, DATE '2025-06-30')
         - CASE WHEN purchase + to_years(CAST(date_diff('year', purchase, DATE '2025-06-30') AS INTEGER)) > DATE '2025-06-30' THEN 1 ELSE 0 END + 1 AS INTEGER) AS t
  FROM eligible e LEFT JOIN cover c USING (pol_no) WHERE ended IS NULL OR ended > DATE '2025-06-30'),
priced AS (
  SELECT h.*, coalesce(CAST(r.prem AS DOUBLE), 0) AS prem, CASE WHEN h.policy_year > h.ppp THEN 0 ELSE CAST(
           CASE h.policy_year WHEN 1 THEN x.r1 WHEN 2 THEN x.r2 WHEN 3 THEN x.r3 WHEN 4 THEN x.r4 WHEN 5 THEN x.r5 ELSE x.r6_ END AS DOUBLE) END AS expense
  FROM healthy h LEFT JOIN (SELECT DISTINCT age_buy, sex, ppp, prem FROM prem_std_real) r USING (age_buy, sex, ppp)
  LEFT JOIN pre_add_exp_ratio x USING (ppp))
SELECT l.insur_code, l.year_ahead, count(*) AS policies, sum(premium) AS premiums, sum(premium * expense) AS expenses, sum(claim) AS claims
FROM (SELECT i.insur_code, CAST(f.policy_year - i.t + 1 AS INTEGER) AS year_ahead, f.expense,
             CASE WHEN f.policy_year <= i.ppp THEN f.prem * i.s / 10000 * CAST(f.lx_d AS DOUBLE) / CAST(now.lx_d AS DOUBLE) ELSE 0 END AS premium,
             i.s * CAST(f.dx_d + f.dx_ci AS DOUBLE) / CAST(now.lx_d AS DOUBLE) AS claim
      FROM held i JOIN healthy now ON now.age_buy = i.age_buy AND now.sex = i.sex AND now.ppp = i.ppp AND now.policy_year = i.t
      JOIN priced f ON f.age_buy = i.age_buy AND f.sex = i.sex AND f.ppp = i.ppp AND f.policy_year >= i.t) l
GROUP BY l.insur_code, l.year_ahead
