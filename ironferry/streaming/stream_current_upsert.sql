-- The latest known row of every key. (DuckDB)
SELECT mrid_company, mrid_policy, seq_num, cycle_date, rec_num,
       status, plan_code, agency_code, insured_name, face_amount, premium, paid_to, remark
FROM policy_snapshots
WHERE mrid_company IS NOT NULL AND mrid_policy IS NOT NULL AND seq_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mrid_company, mrid_policy, seq_num ORDER BY cycle_date DESC, rec_num DESC) = 1
