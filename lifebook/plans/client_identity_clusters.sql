-- client_identity_clusters: DuckDB reference for the job of the same name, over the landing tables as views.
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
FROM lab JOIN sizes ON lab.cluster_id = sizes.cluster_id
