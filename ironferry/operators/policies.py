"""Column definitions and payment matching for snapshots of insured persons."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ironferry.operators.snapshots import SnapshotColumns, cycle_calendar
from ironferry.sql import sql
from ironferry.workspace import lookup_side

POLICY_COLUMNS = SnapshotColumns(
    keys=("mrid_company", "mrid_policy", "seq_num"),
    business=(
        "status",
        "plan_code",
        "agency_code",
        "insured_name",
        "face_amount",
        "premium",
        "paid_to",
        "remark",
    ),
    lineage=("mr_rec_num", "rec_num", "start_byte_pos"),
)


def match_payments_to_snapshots(
    payments: DataFrame, snapshots: DataFrame, cycles: Sequence[date]
) -> DataFrame:
    """Join payments to snapshots on ``policy_no``, as of each payment's ``cycle_date``.

    Snapshots are first aggregated to one row per policy, holding its cycle history. The join is thus one-to-many
    even for a group policy with millions of members and payments, so a skewed key can be split across tasks.
    """
    policy_history = sql(
        """
        SELECT policy_no, collect_list(struct(cycle_date, members, cycle_after)) AS history
        FROM (SELECT mrid_policy AS policy_no, cycle_date, count(DISTINCT seq_num) AS members
              FROM snapshots WHERE mrid_policy IS NOT NULL GROUP BY ALL)
        JOIN calendar USING (cycle_date) GROUP BY ALL""",
        snapshots=snapshots,
        calendar=cycle_calendar(payments.sparkSession, cycles),
    )
    return sql(
        """
        SELECT file_id, line_no, cycle_date, policy_no, latest.cycle_date AS snapshot_date,
               coalesce(latest.members, 0) AS members,
               CASE WHEN policy_no IS NULL THEN 'no_policy_no' WHEN latest IS NULL THEN 'unknown'
                    WHEN latest.cycle_after <= cycle_date THEN 'dropped' ELSE 'on_file' END AS finding
        FROM (SELECT *, array_max(filter(history, seen -> seen.cycle_date <= cycle_date)) AS latest
              FROM payments LEFT JOIN policies USING (policy_no))""",
        payments=payments,
        policies=lookup_side(policy_history),
    )
