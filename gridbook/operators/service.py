"""What the messages and the status log say about the past: supply periods and the portfolio at each month end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridbook.functions.running import running_extreme
from gridbook.operators.ingest import INGEST_ACTION_FILES_SQL, ingest_action_files
from gridbook.operators.lifecycle import supply_boundaries


def service_periods(account_actions: DataFrame) -> DataFrame:
    """account_id, start_date and end_date (NULL while open) of every supply period; both days belong to it.

    Reloaded and unusable messages don't count, nor does a boundary whose next one of the same kind is a
    correction.  The rest is reduced to one row per account and day, so the windows over an
    account never hold more rows than the calendar has days, however many messages it gets.
    """
    events = supply_boundaries(ingest_action_files(account_actions).clean).withColumn("track", F.struct("account_id", "start_flag"))
    following = running_extreme(events, "track", "account_action_id", F.struct("account_action_id", "change_flag"), "next_event", "min", following=True)
    valid = following.where(~F.coalesce(F.col("next_event.change_flag"), F.lit(False)))
    days = valid.groupBy("account_id", "event_date").agg(F.max("start_flag").alias("starts"), F.max(~F.col("start_flag")).alias("ends"))
    by_day = Window.partitionBy("account_id").orderBy("event_date")
    # Starts come before ends within a day, so supply goes on overnight exactly if the day has no end.
    running = F.coalesce(F.lag(~F.col("ends")).over(by_day), F.lit(False))
    closing = F.when(F.col("ends") & (F.col("running") | F.col("starts")), F.col("event_date"))
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    marked = days.withColumn("running", running).withColumn("end_date", F.min(closing).over(later))
    return marked.where(F.col("starts") & ~F.col("running")).select("account_id", F.col("event_date").alias("start_date"), "end_date")


SERVICE_PERIODS_SQL = f"""
WITH kept AS ({INGEST_ACTION_FILES_SQL}), boundary AS (
  SELECT a.account_action_id, a.account_id, a.effective_date AS day, a.tran_code = 'CHANGE_REQ' AS changed,
         (a.tran_code = 'ENROLL_RSP' AND coalesce(a.response_code, '') = 'A') OR a.tran_code = 'REINSTATE_REQ'
         OR (a.tran_code = 'CHANGE_REQ' AND coalesce(a.change_code, '') = 'START_DATE') AS starts
  FROM account_actions a JOIN kept USING (account_action_id)
  WHERE a.file_type <> 'TO_UTILITY' AND a.effective_date IS NOT NULL
    AND ((a.tran_code IN ('ENROLL_RSP', 'DROP_RSP') AND a.response_code = 'A') OR a.tran_code IN ('REINSTATE_REQ', 'DROP_REQ')
         OR (a.tran_code = 'CHANGE_REQ' AND a.change_code IN ('START_DATE', 'END_DATE')))
), corrected AS (
  SELECT *, lead(changed, 1, false) OVER (PARTITION BY account_id, starts ORDER BY account_action_id) AS replaced FROM boundary
), turns AS (
  SELECT *, lag(starts, 1, false) OVER (PARTITION BY account_id ORDER BY day, starts DESC, account_action_id) AS before
  FROM corrected WHERE NOT replaced
), flips AS (
  SELECT account_id, starts, day, lead(day) OVER (PARTITION BY account_id ORDER BY day, starts DESC, account_action_id) AS next_day
  FROM turns WHERE starts <> before
)
SELECT account_id, day AS start_date, next_day AS end_date FROM flips WHERE starts
"""


def portfolio_history(account_status_log: DataFrame, accounts: DataFrame, first: dt.date = dt.date(2023, 1, 1),
                      last: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Number of accounts per month end, utility, commodity, status and status a month before (NONE if there was none).

    ``first`` and ``last`` are the first days of the months to report.  The log's ids, not its times, tell which of two statuses
    is newer.  Spells between two changes are counted before they are spread over their months.
    """
    before = F.add_months(F.lit(first), -1)
    months = (account_status_log.where(F.col("logged_ts") < F.add_months(F.lit(last), 1))
              .groupBy("account_id", F.greatest(F.trunc("logged_ts", "month"), before).alias("month"))
              .agg(F.max(F.struct("account_status_log_id", "status")).alias("newest")))
    by_month = Window.partitionBy("account_id").orderBy("month")  # at most one row per reported month
    spells = months.select(
        "account_id", "month", F.max("newest").over(by_month)["status"].alias("status"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last)).alias("until"))
    spells = spells.withColumn("earlier", F.coalesce(F.lag("status").over(by_month), F.lit("NONE")))
    keys = ["utility_code", "commodity", "status"]
    counted = (spells.join(accounts.select("account_id", "utility_code", "commodity"), "account_id")
               .groupBy(*keys, "earlier", "month", "until").agg(F.count(F.lit(1)).alias("n")))
    spread = counted.withColumn("at", F.explode(F.expr("sequence(month, until, interval 1 month)"))).where(F.col("at") >= F.lit(first))
    previous = F.when(F.col("at") == F.col("month"), F.col("earlier")).otherwise(F.col("status"))
    return (spread.groupBy(F.last_day("at").alias("month_end"), "utility_code", "commodity", previous.alias("previous_status"), "status")
            .agg(F.sum("n").alias("account_count")))


PORTFOLIO_HISTORY_SQL = """
WITH ends AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end, CAST(m - INTERVAL 1 DAY AS DATE) AS month_before
  FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) r(m)
), statuses AS (
  SELECT e.month_end, l.account_id, arg_max(l.status, l.account_status_log_id) AS status,
         arg_max(l.status, l.account_status_log_id) FILTER (WHERE CAST(l.logged_ts AS DATE) <= e.month_before) AS previous_status
  FROM ends e JOIN account_status_log l ON CAST(l.logged_ts AS DATE) <= e.month_end GROUP BY 1, 2
)
SELECT month_end, utility_code, commodity, coalesce(previous_status, 'NONE') AS previous_status, s.status, count(*) AS account_count
FROM statuses s JOIN accounts a USING (account_id) GROUP BY ALL
"""
