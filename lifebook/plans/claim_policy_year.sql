-- claim_policy_year: DuckDB reference for the job of the same name, over the landing tables as views.
WITH dc AS (SELECT DISTINCT * FROM claim_info),
c AS (SELECT pol_no, (CASE WHEN regexp_full_match(substr(buy_datetime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(buy_datetime, 1, 10), '%Y-%m-%d') AS DATE) END) AS purchase_date, (CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{8}') THEN CAST(try_strptime(claim_date, '%Y%m%d') AS DATE) END) AS claim_date, claim_mnt FROM dc)
SELECT pol_no, purchase_date, claim_date, CAST(((year(claim_date) - year(purchase_date)) - CASE WHEN purchase_date + to_years(CAST(year(claim_date) - year(purchase_date) AS INTEGER)) > claim_date THEN 1 ELSE 0 END) + 1 AS INTEGER) AS policy_year, claim_mnt
FROM c WHERE pol_no IS NOT NULL AND purchase_date IS NOT NULL AND claim_date IS NOT NULL AND claim_date >= purchase_date
