-- claim_validation: DuckDB reference for the job of the same name, over the landing tables as views.
WITH known AS (SELECT DISTINCT pol_no FROM policy_benefit),
numbered AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.pol_no, c.user_id, c.buy_datetime, c.insur_code, c.claim_date, c.claim_item, c.claim_mnt) AS copy,
         k.pol_no IS NOT NULL AS is_known, (CASE WHEN regexp_full_match(c.claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(c.claim_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(c.claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(c.claim_date, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(c.claim_date, '[0-9]{8}') THEN CAST(try_strptime(c.claim_date, '%Y%m%d') AS DATE) END) AS cd, (CASE WHEN regexp_full_match(substr(c.buy_datetime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(c.buy_datetime, 1, 10), '%Y-%m-%d') AS DATE) END) AS pd
  FROM claim_info c LEFT JOIN known k ON c.pol_no = k.pol_no)
SELECT pol_no, claim_date,
       CASE WHEN copy > 1 THEN 'repeat' WHEN pol_no IS NULL THEN 'null_policy' WHEN NOT is_known THEN 'unknown_policy'
            WHEN cd IS NULL THEN 'bad_date' WHEN coalesce(cd < pd, false) THEN 'before_purchase'
            WHEN claim_mnt IS NULL THEN 'null_amount' END AS reason
FROM numbered
