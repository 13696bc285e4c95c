-- claims_running_total: DuckDB reference for the job of the same name, over the landing tables as views.
WITH dc AS (SELECT DISTINCT * FROM claim_info), dated AS (SELECT pol_no, (CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{8}') THEN CAST(try_strptime(claim_date, '%Y%m%d') AS DATE) END) AS claim_date, claim_mnt FROM dc),
ok AS (SELECT * FROM dated WHERE pol_no IS NOT NULL AND claim_date IS NOT NULL AND claim_mnt IS NOT NULL)
SELECT pol_no, CAST(row_number() OVER w AS INTEGER) AS seq, claim_date, claim_mnt,
       CAST(sum(claim_mnt) OVER w AS DECIMAL(26,4)) AS running_amount
FROM ok WINDOW w AS (PARTITION BY pol_no ORDER BY claim_date, claim_mnt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
