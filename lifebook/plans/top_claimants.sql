-- top_claimants: DuckDB reference for the job of the same name, over the landing tables as views.
WITH dc AS (SELECT DISTINCT * FROM claim_info), totals AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS claims, CAST(sum(claim_mnt) AS DECIMAL(26,4)) AS net_amount,
         min((CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{8}') THEN CAST(try_strptime(claim_date, '%Y%m%d') AS DATE) END)) AS first_claim_date, max((CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{8}') THEN CAST(try_strptime(claim_date, '%Y%m%d') AS DATE) END)) AS last_claim_date
  FROM dc WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY net_amount DESC, user_id ASC) AS INTEGER) AS rank, user_id, claims, net_amount
FROM totals WHERE net_amount IS NOT NULL ORDER BY net_amount DESC, user_id ASC LIMIT 10
