-- person_cover_accumulation: DuckDB reference for the job of the same name, over the landing tables as views.
WITH dated AS (
  SELECT p.*, (CASE WHEN regexp_full_match(p.buy_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(p.buy_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(p.buy_datetime, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(p.buy_datetime, '%Y/%m/%d %H:%M') AS DATE) WHEN regexp_full_match(p.buy_datetime, '[0-9]{8}') THEN CAST(try_strptime(p.buy_datetime, '%Y%m%d') AS DATE) END) AS purchase,
         s.pol_no IS NOT NULL OR p.pol_flag = 0 AS terminated,
         CASE WHEN s.elapse_date IS NOT NULL THEN CASE WHEN regexp_full_match(s.elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.elapse_date, '%Y-%m-%d') AS DATE) END
              ELSE CASE WHEN regexp_full_match(p.elapse_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(p.elapse_date, '%Y-%m-%d') AS DATE) END END AS term,
         d.pol_no IS NOT NULL AS registered,
         CASE WHEN regexp_full_match(d.death_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d.death_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(d.death_date, '[0-9]{8}') THEN CAST(try_strptime(d.death_date, '%Y%m%d') AS DATE) END AS death
  FROM (SELECT DISTINCT ON (pol_no) * FROM policy_benefit) p
  LEFT JOIN (SELECT DISTINCT ON (pol_no) pol_no, elapse_date FROM policy_surrender) s USING (pol_no)
  LEFT JOIN (SELECT DISTINCT ON (pol_no) pol_no, death_date FROM death_register) d USING (pol_no)),
lives AS (
  SELECT pol_no, user_id, insur_code, ppp, age_buy, purchase,
         CASE WHEN registered AND (NOT terminated OR death <= term) THEN death WHEN terminated THEN term END AS ended,
         registered AND (NOT terminated OR death <= term) AS died
  FROM dated
  WHERE purchase IS NOT NULL AND (NOT terminated OR coalesce(term >= purchase, false))
    AND (NOT registered OR coalesce(death >= purchase, false))),
persons AS (
WITH RECURSIVE ids AS (
  SELECT DISTINCT user_id FROM policy_client),
vals AS (
  SELECT DISTINCT user_id, 'id:' || upper(trim(id_card)) AS v FROM policy_client
  WHERE id_card IS NOT NULL AND trim(id_card) <> ''
  UNION
  SELECT DISTINCT user_id, 'ph:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM policy_client
  WHERE phone IS NOT NULL AND regexp_replace(phone, '[^0-9]', '', 'g') <> ''),
links AS (
  SELECT a.user_id AS a, b.user_id AS b FROM vals a JOIN vals b ON a.v = b.v AND a.user_id <> b.user_id),
reach(node, label) AS (
  SELECT user_id, user_id FROM ids
  UNION
  SELECT l.b, r.label FROM reach r JOIN links l ON l.a = r.node),
lab AS (SELECT node, min(label) AS cluster_id FROM reach GROUP BY node),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM lab GROUP BY cluster_id)
SELECT lab.node AS user_id, lab.cluster_id, CAST(sizes.cluster_size AS BIGINT) AS cluster_size
FROM lab JOIN sizes ON lab.cluster_id = sizes.cluster_id),
cover AS (SELECT DISTINCT ON (pol_no) pol_no, sum_assured FROM policy_cover)
SELECT p.cluster_id, count(DISTINCT l.user_id) AS client_ids, count(*) AS policies,
       CAST(sum(coalesce(c.sum_assured, 10000)) AS DECIMAL(26,2)) AS sum_assured
FROM lives l JOIN persons p USING (user_id) LEFT JOIN cover c USING (pol_no)
WHERE l.purchase <= DATE '2025-06-30' AND (l.ended IS NULL OR l.ended > DATE '2025-06-30') GROUP BY p.cluster_id
