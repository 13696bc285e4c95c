-- claim_amount_smoothing: DuckDB reference for the job of the same name, over the landing tables as views.
WITH RECURSIVE dc AS (SELECT DISTINCT * FROM claim_info), dated AS (SELECT pol_no, (CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(claim_date, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(claim_date, '[0-9]{8}') THEN CAST(try_strptime(claim_date, '%Y%m%d') AS DATE) END) AS claim_date, claim_mnt FROM dc),
ok AS (SELECT * FROM dated WHERE pol_no IS NOT NULL AND claim_date IS NOT NULL AND claim_mnt IS NOT NULL),
numbered AS (SELECT pol_no, CAST(row_number() OVER (PARTITION BY pol_no ORDER BY claim_date, claim_mnt) AS INTEGER) AS seq, claim_date, claim_mnt FROM ok),
s(pol_no, seq, smoothed) AS (
  SELECT pol_no, seq, CAST(claim_mnt AS DOUBLE) FROM numbered WHERE seq = 1
  UNION ALL
  SELECT n.pol_no, n.seq, (s.smoothed + CAST(n.claim_mnt AS DOUBLE)) / 2.0
  FROM s JOIN numbered n ON n.pol_no = s.pol_no AND n.seq = s.seq + 1)
SELECT n.pol_no, n.seq, n.claim_date, n.claim_mnt, s.smoothed FROM numbered n JOIN s USING (pol_no, seq)
