-- persistency_by_cohort: DuckDB reference for the job of the same name, over the landing tables as views.
WITH bought AS (SELECT *, (CASE WHEN regexp_full_match(buy_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(buy_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(buy_datetime, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(buy_datetime, '%Y/%m/%d %H:%M') AS DATE) WHEN regexp_full_match(buy_datetime, '[0-9]{8}') THEN CAST(try_strptime(buy_datetime, '%Y%m%d') AS DATE) END) AS purchase FROM (SELECT DISTINCT ON (pol_no) * FROM policy_benefit)),
purchased AS (SELECT * FROM bought WHERE purchase IS NOT NULL), spol AS (SELECT DISTINCT ON (pol_no) * FROM policy_benefit),
ssur AS (SELECT DISTINCT ON (pol_no) pol_no, elapse_date FROM policy_surrender),
status AS (
  SELECT p.pol_no, p.user_id,
         CAST(CASE WHEN s.pol_no IS NOT NULL THEN 0 ELSE p.pol_flag END AS SMALLINT) AS pol_flag,
         CASE WHEN s.pol_no IS NOT NULL AND s.elapse_date IS NOT NULL THEN (CASE WHEN regexp_full_match(s.elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.elapse_date, '%Y-%m-%d') AS DATE) END)
              ELSE (CASE WHEN regexp_full_match(p.elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(p.elapse_date, '%Y-%m-%d') AS DATE) END) END AS elapse_date
  FROM spol p LEFT JOIN ssur s ON p.pol_no = s.pol_no),
pols AS (
  SELECT p.pol_no, p.purchase, CASE WHEN s.pol_flag = 0 THEN s.elapse_date END AS term_date
  FROM purchased p JOIN status s ON p.pol_no = s.pol_no
  WHERE NOT (s.pol_flag = 0 AND s.elapse_date IS NULL)),
years AS (
  SELECT pol_no, purchase, term_date, CAST(d.range AS INTEGER) AS duration
  FROM pols, range(1, 40) d
  WHERE purchase + to_years(CAST(d.range AS INTEGER)) <= DATE '2025-06-30')
SELECT CAST(year(purchase) AS INTEGER) AS cohort, duration, CAST(count(*) AS BIGINT) AS exposed,
       CAST(sum(CASE WHEN term_date IS NULL OR term_date > purchase + to_years(duration) THEN 1 ELSE 0 END) AS BIGINT) AS persisting,
       CAST(sum(CASE WHEN term_date IS NULL OR term_date > purchase + to_years(duration) THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS persistency
FROM years GROUP BY 1, 2
