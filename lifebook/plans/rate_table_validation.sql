-- rate_table_validation: DuckDB reference for the job of the same name, over the landing tables as views.
WITH ages AS (SELECT CAST(range AS INTEGER) AS age FROM range(0, 106)),
m AS (
  SELECT age, count(*) AS n,
         max(CASE WHEN cl1 IS NULL OR cl2 IS NULL OR cl3 IS NULL OR cl4 IS NULL OR cl5 IS NULL OR cl6 IS NULL THEN 1 ELSE 0 END) AS has_null,
         max(CASE WHEN coalesce(cl1 < 0 OR cl1 > 1, false) OR coalesce(cl2 < 0 OR cl2 > 1, false) OR coalesce(cl3 < 0 OR cl3 > 1, false)
                   OR coalesce(cl4 < 0 OR cl4 > 1, false) OR coalesce(cl5 < 0 OR cl5 > 1, false) OR coalesce(cl6 < 0 OR cl6 > 1, false) THEN 1 ELSE 0 END) AS has_out
  FROM mort_10_13 WHERE age BETWEEN 0 AND 105 GROUP BY age),
d AS (
  SELECT age, count(*) AS n,
         max(CASE WHEN male IS NULL OR female IS NULL OR k_male IS NULL OR k_female IS NULL THEN 1 ELSE 0 END) AS has_null,
         max(CASE WHEN coalesce(male < 0 OR male > 1, false) OR coalesce(female < 0 OR female > 1, false)
                   OR coalesce(k_male < 0 OR k_male > 1, false) OR coalesce(k_female < 0 OR k_female > 1, false) THEN 1 ELSE 0 END) AS has_out
  FROM dd_table WHERE age BETWEEN 0 AND 105 GROUP BY age),
both_tables AS (
  SELECT 'mort_10_13' AS table_name, a.age, m.n, m.has_null, m.has_out FROM ages a LEFT JOIN m ON a.age = m.age
  UNION ALL
  SELECT 'dd_table', a.age, d.n, d.has_null, d.has_out FROM ages a LEFT JOIN d ON a.age = d.age)
SELECT table_name, age, 'missing' AS problem FROM both_tables WHERE n IS NULL
UNION ALL SELECT table_name, age, 'repeated' FROM both_tables WHERE n > 1
UNION ALL SELECT table_name, age, 'null_rate' FROM both_tables WHERE has_null = 1
UNION ALL SELECT table_name, age, 'out_of_range' FROM both_tables WHERE has_out = 1
