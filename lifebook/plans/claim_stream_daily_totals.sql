-- claim_stream_daily_totals: DuckDB reference for the job of the same name, over the landing tables as views.
WITH dc AS (SELECT DISTINCT * FROM claim_info), d AS (SELECT (CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{8}') THEN CAST(try_strptime(claim_date, '%Y%m%d') AS DATE) END) AS claim_day, claim_mnt FROM dc)
SELECT claim_day, CAST(count(*) AS BIGINT) AS claims, CAST(sum(claim_mnt) AS DECIMAL(26,4)) AS net_amount FROM d WHERE claim_day IS NOT NULL GROUP BY claim_day
