-- client_csv_scan: DuckDB reference for the job of the same name, over the landing tables as views.
SELECT user_id, name FROM policy_client
