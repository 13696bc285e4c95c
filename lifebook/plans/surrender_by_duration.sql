-- surrender_by_duration: DuckDB reference for the job of the same name, over the landing tables as views.
WITH s AS (SELECT DISTINCT ON (pol_no) pol_no, (CASE WHEN regexp_full_match(substr(buy_datetime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(buy_datetime, 1, 10), '%Y-%m-%d') AS DATE) END) AS purchase, (CASE WHEN regexp_full_match(elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(elapse_date, '%Y-%m-%d') AS DATE) END) AS surrendered FROM policy_surrender),
b AS (SELECT DISTINCT ON (pol_no) pol_no, insur_code FROM policy_benefit)
SELECT b.insur_code, CAST(((year(s.surrendered) - year(s.purchase)) - CASE WHEN s.purchase + to_years(CAST(year(s.surrendered) - year(s.purchase) AS INTEGER)) > s.surrendered THEN 1 ELSE 0 END) + 1 AS INTEGER) AS policy_year, CAST(count(*) AS BIGINT) AS surrenders
FROM s JOIN b ON s.pol_no = b.pol_no
WHERE s.surrendered IS NOT NULL AND s.purchase IS NOT NULL AND s.surrendered >= s.purchase
GROUP BY 1, 2
