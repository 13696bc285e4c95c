-- policy_movement_by_year: DuckDB reference for the job of the same name, over the landing tables as views.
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
years AS (
  SELECT insur_code, CAST(unnest(range(min(year(purchase)), 2025)) AS INTEGER) AS year FROM lives GROUP BY insur_code)
SELECT y.insur_code, y.year,
       count(*) FILTER (year(purchase) < y.year AND (ended IS NULL OR year(ended) >= y.year)) AS opening,
       count(*) FILTER (year(purchase) = y.year) AS sold,
       count(*) FILTER (year(ended) = y.year AND NOT died) AS surrendered,
       count(*) FILTER (year(ended) = y.year AND died) AS died,
       count(*) FILTER (year(purchase) <= y.year AND (ended IS NULL OR year(ended) > y.year)) AS closing
FROM years y JOIN lives l ON l.insur_code = y.insur_code GROUP BY ALL
