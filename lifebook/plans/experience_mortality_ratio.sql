-- experience_mortality_ratio: DuckDB reference for the job of the same name, over the landing tables as views.
WITH dated AS (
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
years AS (
  SELECT *, age_buy + t AS age, purchase + to_years(t) AS begins, purchase + to_years(t + 1) AS following
  FROM (SELECT *, CAST(unnest(range(0, 30)) AS INTEGER) AS t FROM eligible)),
exposed AS (
  SELECT *, coalesce(died AND ended >= begins AND ended < following AND ended <= DATE '2025-06-30', false) AS death,
         greatest(0, date_diff('day', begins, least(following, coalesce(ended, following), DATE '2025-06-30')))
           / CAST(date_diff('day', begins, following) AS DOUBLE) AS share
  FROM years)
SELECT CAST(e.age // 10 * 10 AS INTEGER) AS age_band, e.sex, sum(CASE WHEN death THEN 1.0 ELSE share END) AS exposure,
       count(*) FILTER (death) AS deaths,
       sum(CASE WHEN death THEN 1.0 ELSE share END * CAST(CASE WHEN e.sex = 'M' THEN m.cl1 ELSE m.cl2 END AS DOUBLE)) AS expected,
       count(*) FILTER (death) / sum(CASE WHEN death THEN 1.0 ELSE share END * CAST(CASE WHEN e.sex = 'M' THEN m.cl1 ELSE m.cl2 END AS DOUBLE)) AS ratio
FROM exposed e LEFT JOIN mort_10_13 m USING (age) GROUP BY 1, 2 HAVING sum(CASE WHEN death THEN 1.0 ELSE share END) > 0
