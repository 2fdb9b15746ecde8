-- The resolved rows of each month's last cycle. (DuckDB)
WITH resolved AS (
    SELECT * FROM policy_snapshots
    WHERE mrid_company IS NOT NULL AND mrid_policy IS NOT NULL AND seq_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mrid_company, mrid_policy, seq_num, cycle_date ORDER BY rec_num DESC) = 1)
SELECT last_day(cycle_date) AS month_end, mrid_company, mrid_policy, seq_num, cycle_date,
       status, plan_code, agency_code, insured_name, face_amount, premium, paid_to, remark
FROM resolved
WHERE cycle_date IN (SELECT max(cycle_date) FROM policy_snapshots GROUP BY last_day(cycle_date))
