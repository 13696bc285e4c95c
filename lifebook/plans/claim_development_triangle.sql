-- claim_development_triangle: DuckDB reference for the job of the same name, over the landing tables as views.
WITH notices AS (
  SELECT * FROM (SELECT claim_id, notice_no, coalesce(claim_mnt, 0) AS amount,
         CASE WHEN regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(accident_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(accident_date, '[0-9]{8}') THEN CAST(try_strptime(accident_date, '%Y%m%d') AS DATE) END AS accident,
         CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(report_date, '[0-9]{8}') THEN CAST(try_strptime(report_date, '%Y%m%d') AS DATE) END AS reported
  FROM (SELECT DISTINCT * FROM claim_notice)) WHERE accident <= reported AND year(reported) <= 2024),
states AS (
  SELECT y.year, n.claim_id, max_by(year(accident), notice_no) AS accident_year, max_by(amount, notice_no) AS amount
  FROM notices n JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(1990, 2025)) y ON year(n.reported) <= y.year GROUP BY ALL),
triangle AS (
  SELECT CAST(a.accident_year AS INTEGER) AS accident_year, CAST(d.range AS INTEGER) AS delay, count(s.claim_id) AS claims,
         CAST(coalesce(sum(s.amount), 0) AS DECIMAL(26,4)) AS incurred
  FROM (SELECT DISTINCT year(accident) AS accident_year FROM notices) a JOIN range(0, 40) d ON d.range <= 2024 - a.accident_year
  LEFT JOIN states s ON s.accident_year = a.accident_year AND s.year = a.accident_year + d.range GROUP BY ALL)
SELECT * FROM triangle
