-- claim_dedup: DuckDB reference for the job of the same name, over the landing tables as views.
SELECT DISTINCT pol_no, user_id, buy_datetime, insur_code, claim_date, claim_item, claim_mnt FROM claim_info
