-- lapse_rate_graduation: DuckDB reference for the job of the same name, over the landing tables as views.
WITH bought AS (
  SELECT pol_no, (CASE WHEN regexp_full_match(buy_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(buy_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(buy_datetime, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(buy_datetime, '%Y/%m/%d %H:%M') AS DATE) WHEN regexp_full_match(buy_datetime, '[0-9]{8}') THEN CAST(try_strptime(buy_datetime, '%Y%m%d') AS DATE) END) AS purchase FROM (SELECT DISTINCT ON (pol_no) * FROM policy_benefit)),
sur AS (SELECT DISTINCT ON (pol_no) pol_no, (CASE WHEN regexp_full_match(elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(elapse_date, '%Y-%m-%d') AS DATE) END) AS surrendered FROM policy_surrender),
pols AS (
  SELECT b.purchase, s.surrendered,
         least(DATE '2025-06-30', coalesce(s.surrendered, DATE '2025-06-30')) AS last
  FROM bought b LEFT JOIN sur s ON b.pol_no = s.pol_no WHERE b.purchase IS NOT NULL),
years AS (
  SELECT purchase, surrendered, CAST(t.range AS INTEGER) AS policy_year
  FROM pols, range(1, 60) t
  WHERE last >= purchase AND t.range <= ((year(last) - year(purchase)) - CASE WHEN purchase + to_years(CAST(year(last) - year(purchase) AS INTEGER)) > last THEN 1 ELSE 0 END) + 1),
crude AS (
  SELECT policy_year, CAST(count(*) AS BIGINT) AS exposed,
         CAST(sum(CASE WHEN surrendered IS NOT NULL AND ((year(surrendered) - year(purchase)) - CASE WHEN purchase + to_years(CAST(year(surrendered) - year(purchase) AS INTEGER)) > surrendered THEN 1 ELSE 0 END) + 1 = policy_year THEN 1 ELSE 0 END) AS BIGINT) AS surrenders
  FROM years GROUP BY policy_year)
SELECT policy_year, exposed, surrenders, CAST(surrenders AS DOUBLE) / exposed AS crude_rate,
       CAST(sum(surrenders) OVER w AS DOUBLE) / sum(exposed) OVER w AS graduated_rate
FROM crude WINDOW w AS (ORDER BY policy_year ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
