"""Account statements: each customer's invoices and payments with the running balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridbook.functions.common import MONEY


def customer_ledger(account_invoice: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """One row per invoice and paid payment with the customer's balance after it; above 0 the customer owes money.

    Entries are in order of date, invoices before payments, then id.  The balance is that of the months before plus a running
    sum within the month, so a customer with very many entries is spread over several tasks.
    """
    entry = lambda df, kind, key, day, amount: df.select(
        "cust_id", F.lit(kind).alias("entry_type"), F.col(key).alias("entry_id"), day.alias("entry_date"), amount.cast(MONEY).alias("amount"))
    invoices = account_invoice.where(F.col("payment_status").isNull() | (F.col("payment_status") != "CANCEL_REBILL"))
    entries = entry(invoices, "INVOICE", "account_invoice_id", F.col("invoice_date"), F.col("total_amount")).unionByName(
        entry(payment_lines.where(F.col("payment_status") == "PAID"), "PAYMENT", "account_payment_id",
              F.to_date("payment_ts"), -F.col("payment_amount"))).withColumn("month", F.trunc("entry_date", "month"))
    earlier = Window.partitionBy("cust_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = entries.groupBy("cust_id", "month").agg(F.sum("amount").alias("total")).select(
        "cust_id", "month", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("cust_id", "month").orderBy("entry_date", "entry_type", "entry_id").rowsBetween(Window.unboundedPreceding, 0)
    return entries.withColumn("running", F.sum("amount").over(within)).join(months, ["cust_id", "month"]).select(
        "cust_id", "entry_type", "entry_id", "entry_date", "amount", (F.col("carried") + F.col("running")).cast(MONEY).alias("balance"))


CUSTOMER_LEDGER_SQL = """
WITH entries AS (
  SELECT cust_id, 'INVOICE' AS entry_type, account_invoice_id AS entry_id, invoice_date AS entry_date, total_amount AS amount
  FROM account_invoice WHERE payment_status IS DISTINCT FROM 'CANCEL_REBILL'
  UNION ALL
  SELECT cust_id, 'PAYMENT', account_payment_id, CAST(payment_ts AS DATE), -payment_amount FROM payment_lines WHERE payment_status = 'PAID'
)
SELECT *, CAST(sum(amount) OVER (PARTITION BY cust_id ORDER BY entry_date, entry_type, entry_id) AS DECIMAL(18,2)) AS balance FROM entries
"""
