-- claims_after_surrender: DuckDB reference for the job of the same name, over the landing tables as views.
WITH spol AS (SELECT DISTINCT ON (pol_no) * FROM policy_benefit),
ssur AS (SELECT DISTINCT ON (pol_no) pol_no, elapse_date FROM policy_surrender),
status AS (
  SELECT p.pol_no, p.user_id,
         CAST(CASE WHEN s.pol_no IS NOT NULL THEN 0 ELSE p.pol_flag END AS SMALLINT) AS pol_flag,
         CASE WHEN s.pol_no IS NOT NULL AND s.elapse_date IS NOT NULL THEN (CASE WHEN regexp_full_match(s.elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.elapse_date, '%Y-%m-%d') AS DATE) END)
              ELSE (CASE WHEN regexp_full_match(p.elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(p.elapse_date, '%Y-%m-%d') AS DATE) END) END AS elapse_date
  FROM spol p LEFT JOIN ssur s ON p.pol_no = s.pol_no), dc AS (SELECT DISTINCT * FROM claim_info),
ends AS (SELECT pol_no, elapse_date FROM status WHERE pol_flag = 0 AND elapse_date IS NOT NULL),
c AS (SELECT pol_no, (CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{8}') THEN CAST(try_strptime(claim_date, '%Y%m%d') AS DATE) END) AS claim_date, claim_mnt FROM dc)
SELECT c.pol_no, c.claim_date, e.elapse_date, c.claim_mnt, CAST(datediff('day', e.elapse_date, c.claim_date) AS INTEGER) AS days_after
FROM c JOIN ends e ON c.pol_no = e.pol_no WHERE c.claim_date > e.elapse_date
