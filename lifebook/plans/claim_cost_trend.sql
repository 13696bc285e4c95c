-- claim_cost_trend: DuckDB reference for the job of the same name, over the landing tables as views.
WITH monthly AS (
WITH dc AS (SELECT DISTINCT * FROM claim_info), d AS (SELECT insur_code, (CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{8}') THEN CAST(try_strptime(claim_date, '%Y%m%d') AS DATE) END) AS cd, claim_mnt FROM dc)
SELECT insur_code, CAST(date_trunc('month', cd) AS DATE) AS month, CAST(count(*) AS BIGINT) AS claims, CAST(sum(claim_mnt) AS DECIMAL(26,4)) AS net_amount
FROM d WHERE cd IS NOT NULL GROUP BY insur_code, date_trunc('month', cd)),
costs AS (
  SELECT coalesce(insur_code, '') AS code, insur_code, month, year(month) * 12 + month(month) AS number,
         CAST(net_amount AS DOUBLE) / claims AS cost FROM monthly WHERE net_amount IS NOT NULL),
slopes AS (
  SELECT w.code, w.number, median((b.cost - a.cost) / (b.number - a.number)) AS trend
  FROM costs w JOIN costs a ON a.code = w.code AND a.number BETWEEN w.number - 23 AND w.number
  JOIN costs b ON b.code = w.code AND b.number BETWEEN w.number - 23 AND w.number AND b.number > a.number GROUP BY ALL)
SELECT w.insur_code, w.month, w.cost, CAST((SELECT count(*) FROM costs a WHERE a.code = w.code AND a.number BETWEEN w.number - 23 AND w.number) AS INTEGER) AS months_used,
       s.trend
FROM costs w LEFT JOIN slopes s USING (code, number)
