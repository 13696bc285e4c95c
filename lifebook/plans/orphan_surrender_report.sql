-- orphan_surrender_report: DuckDB reference for the job of the same name, over the landing tables as views.
SELECT s.pol_no, s.user_id, s.buy_datetime, s.elapse_date
FROM (SELECT DISTINCT * FROM policy_surrender) s
WHERE NOT EXISTS (SELECT 1 FROM policy_benefit b WHERE b.pol_no = s.pol_no)
