"""Snapshot upgrades and data-quality audits of mandates, links and accounts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def blank_key_to_null(col: str = "document_key") -> Column:
    """NULL when the key is empty or only white space."""
    c = F.col(col)
    return F.when(c.rlike(r"^\s*$"), F.lit(None).cast("string")).otherwise(c)


class SnapshotUpgrade(NamedTuple):
    report: DataFrame
    bank_contract: DataFrame
    banks: DataFrame


def snapshot_upgrade(bank_contract: DataFrame, banks: DataFrame) -> SnapshotUpgrade:
    """Mandate and bank snapshots with blank document keys turned into NULL (idempotent)."""
    m = bank_contract.withColumn("document_key", blank_key_to_null())
    b = banks.withColumn("document_key", blank_key_to_null())
    report = (m.select(F.lit("MANDATE").alias("table_name"), F.col("bank_contract_id").alias("row_id"), "document_key")
              .unionByName(b.select(F.lit("BANK").alias("table_name"), F.col("bank_id").alias("row_id"), "document_key")))
    return SnapshotUpgrade(report, m, b)


SNAPSHOT_UPGRADE_SQL = """
SELECT 'MANDATE' AS table_name, bank_contract_id AS row_id,
       CASE WHEN regexp_full_match(document_key, '\\s*') THEN NULL ELSE document_key END AS document_key
FROM bank_contract
UNION ALL
SELECT 'BANK', bank_id, CASE WHEN regexp_full_match(document_key, '\\s*') THEN NULL ELSE document_key END FROM banks
"""


def _rows(df: DataFrame, table: str, rule: str, id_col: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(id_col).alias("row_id"))


def constraint_audit(bank_contract: DataFrame, account_bank_contract: DataFrame, accounts: DataFrame, banks: DataFrame) -> DataFrame:
    """Rows breaking the declared rules of mandates, links and accounts, one row per violation."""
    m, link = bank_contract, account_bank_contract
    out = [
        _rows(m.where(F.col("start_date") > F.col("end_date")), "bank_contract", "MANDATE_DATE_ORDER", "bank_contract_id"),
        _rows(m.where(F.trim("signatory_personal_tax_num") == ""), "bank_contract", "MANDATE_BLANK_TAX", "bank_contract_id"),
        _rows(m.where(F.col("bank_id").isNotNull()).join(banks.select("bank_id"), "bank_id", "left_anti"),
              "bank_contract", "MANDATE_BANK_FK", "bank_contract_id"),
        _rows(link.where(F.col("end_date").isNotNull() & F.col("active_flag")), "account_bank_contract", "LINK_ENDED_ACTIVE",
              "account_bank_contract_id"),
        _rows(link.join(m.select("bank_contract_id"), "bank_contract_id", "left_anti"), "account_bank_contract",
              "LINK_MANDATE_FK", "account_bank_contract_id"),
    ]
    open_links = link.where(F.col("end_date").isNull())
    multi = open_links.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    out.append(_rows(open_links.join(multi, "account_id", "left_semi"), "account_bank_contract", "LINK_MULTI_OPEN",
                     "account_bank_contract_id"))
    out.append(_rows(accounts.where(F.col("start_date") > F.col("end_date")), "accounts", "ACCOUNT_DATE_ORDER", "account_id"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


CONSTRAINT_AUDIT_SQL = """
SELECT 'bank_contract' AS table_name, 'MANDATE_DATE_ORDER' AS rule, bank_contract_id AS row_id FROM bank_contract WHERE start_date > end_date
UNION ALL SELECT 'bank_contract', 'MANDATE_BLANK_TAX', bank_contract_id FROM bank_contract WHERE trim(signatory_personal_tax_num) = ''
UNION ALL SELECT 'bank_contract', 'MANDATE_BANK_FK', bank_contract_id FROM bank_contract m
  WHERE bank_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM banks b WHERE b.bank_id = m.bank_id)
UNION ALL SELECT 'account_bank_contract', 'LINK_ENDED_ACTIVE', account_bank_contract_id FROM account_bank_contract
  WHERE end_date IS NOT NULL AND active_flag
UNION ALL SELECT 'account_bank_contract', 'LINK_MANDATE_FK', account_bank_contract_id FROM account_bank_contract l
  WHERE NOT EXISTS (SELECT 1 FROM bank_contract m WHERE m.bank_contract_id = l.bank_contract_id)
UNION ALL SELECT 'account_bank_contract', 'LINK_MULTI_OPEN', account_bank_contract_id FROM account_bank_contract
  WHERE end_date IS NULL AND account_id IN (SELECT account_id FROM account_bank_contract WHERE end_date IS NULL
                                            GROUP BY account_id HAVING count(*) > 1)
UNION ALL SELECT 'accounts', 'ACCOUNT_DATE_ORDER', account_id FROM accounts WHERE start_date > end_date
"""


def mandate_owner_audit(account_bank_contract: DataFrame, bank_contract: DataFrame, accounts: DataFrame) -> DataFrame:
    """Links of an account to a mandate of another customer."""
    a = accounts.select("account_id", F.col("cust_id").alias("account_cust_id"))
    m = bank_contract.select("bank_contract_id", F.col("cust_id").alias("mandate_cust_id"))
    return (account_bank_contract.select("account_bank_contract_id", "account_id", "bank_contract_id")
            .join(a, "account_id").join(m, "bank_contract_id")
            .where(F.col("account_cust_id") != F.col("mandate_cust_id"))
            .select("account_bank_contract_id", "account_id", "account_cust_id", "mandate_cust_id"))


MANDATE_OWNER_AUDIT_SQL = """
SELECT l.account_bank_contract_id, l.account_id, a.cust_id AS account_cust_id, m.cust_id AS mandate_cust_id
FROM account_bank_contract l JOIN accounts a ON a.account_id = l.account_id
JOIN bank_contract m ON m.bank_contract_id = l.bank_contract_id
WHERE a.cust_id <> m.cust_id
"""
