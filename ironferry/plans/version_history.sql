-- The versions of every record, as islands of consecutive cycles with equal values. (DuckDB)
WITH resolved AS (
    SELECT * FROM policy_snapshots
    WHERE mrid_company IS NOT NULL AND mrid_policy IS NOT NULL AND seq_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mrid_company, mrid_policy, seq_num, cycle_date ORDER BY rec_num DESC) = 1),
cycles AS (
    SELECT cycle_date, row_number() OVER (ORDER BY cycle_date) AS cycle_no
    FROM (SELECT DISTINCT cycle_date FROM policy_snapshots)),
islands AS (
    SELECT *, cycle_no - row_number() OVER (
                  PARTITION BY mrid_company, mrid_policy, seq_num,
                               status, plan_code, agency_code, insured_name, face_amount, premium, paid_to, remark
                  ORDER BY cycle_no) AS island,
           lead(cycle_no) OVER (PARTITION BY mrid_company, mrid_policy, seq_num ORDER BY cycle_no) AS next_seen
    FROM resolved JOIN cycles USING (cycle_date)),
versions AS (
    SELECT mrid_company, mrid_policy, seq_num, island,
           status, plan_code, agency_code, insured_name, face_amount, premium, paid_to, remark,
           min(cycle_date) AS valid_from, max(cycle_no) + 1 AS cycle_no, max(next_seen) AS next_seen
    FROM islands GROUP BY ALL)
SELECT mrid_company, mrid_policy, seq_num, valid_from, cycle_date AS valid_to,
       row_number() OVER (PARTITION BY mrid_company, mrid_policy, seq_num ORDER BY valid_from)::INTEGER AS version_no,
       CASE WHEN cycle_date IS NULL THEN NULL WHEN next_seen = cycle_no THEN 'U' ELSE 'D' END AS ended_by,
       status, plan_code, agency_code, insured_name, face_amount, premium, paid_to, remark
FROM versions LEFT JOIN cycles USING (cycle_no)
