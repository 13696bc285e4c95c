-- landing_snapshot_import: DuckDB reference for the job of the same name, over the landing tables as views.
SELECT 'area' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM area
UNION ALL SELECT 'claim_info', count(*) FROM claim_info
UNION ALL SELECT 'mort_10_13', count(*) FROM mort_10_13
UNION ALL SELECT 'dd_table', count(*) FROM dd_table
UNION ALL SELECT 'pre_add_exp_ratio', count(*) FROM pre_add_exp_ratio
UNION ALL SELECT 'prem_std_real', count(*) FROM prem_std_real
UNION ALL SELECT 'prem_cv_real', count(*) FROM prem_cv_real
UNION ALL SELECT 'policy_client', count(*) FROM policy_client
UNION ALL SELECT 'policy_benefit', count(*) FROM policy_benefit
UNION ALL SELECT 'policy_surrender', count(*) FROM policy_surrender
