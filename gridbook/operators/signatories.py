"""Signatories of mandates: unknown ones recovered from order contacts, missing tax numbers, and the first mandates of existing banks."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbook.functions.common import DEFAULT_AS_OF, blank_to_null, is_blank
from gridbook.operators.contracts import contract_history
from gridbook.operators.mandates import signatory_resolve


def _email(name: str) -> Column:
    return blank_to_null(F.lower(F.trim(name)))


class RecoveredContacts(NamedTuple):
    report: DataFrame       # ord_contact_id, cust_id, contact_type
    contacts: DataFrame     # the added contacts in full
    signatories: DataFrame  # signatory_resolve over the customer contacts after that


def contact_recover(bank_contract: DataFrame, contracts: DataFrame, ord_contacts: DataFrame, ord_customers: DataFrame) -> RecoveredContacts:
    """Add order contacts to their customers where a mandate's signatory is otherwise unknown.

    The signatory's e-mail is that of the mandate's supply contract, without a contract the mandate's own.
    Contacts merged earlier (with a processing time) are the known ones.  Then the signatories are resolved again.
    """
    agreed = contracts.select("contract_id", F.col("contract_email"), F.lit(True).alias("has_contract"))
    email = F.when(F.col("has_contract"), _email("contract_email")).otherwise(_email("signatory_email"))
    mandates = bank_contract.join(agreed, "contract_id", "left").withColumn("email", email)
    owned = ord_contacts.join(ord_customers.where(F.col("cust_id").isNotNull()).select("ord_cust_id", "cust_id"), "ord_cust_id")
    emails = owned.select("ord_contact_id", F.col("processed_ts").isNotNull().alias("known"),
                          F.explode(F.array(_email("email1"), _email("email2"))).alias("email")).where(F.col("email").isNotNull())
    unresolved = mandates.where(F.col("email").isNotNull()).select("email").distinct().join(emails.where("known"), "email", "left_anti")
    matching = emails.where(~F.col("known")).join(unresolved, "email", "left_semi").select("ord_contact_id").distinct()
    added = owned.join(matching, "ord_contact_id", "left_semi").withColumn("contact_type", F.lit("OTHER"))
    everyone = owned.where(F.col("processed_ts").isNotNull()).unionByName(added)
    resolved = signatory_resolve(mandates.withColumn("signatory_email", F.col("email")), everyone.drop("cust_id"), ord_customers)
    return RecoveredContacts(added.select("ord_contact_id", "cust_id", "contact_type"), added, resolved)


def _tax_numbers(pairs: DataFrame, contracts: DataFrame, ord_accounts: DataFrame, accounts: DataFrame, ord_customers: DataFrame) -> DataFrame:
    """``pairs`` (with cust_id and contract_id) and the tax number to use: derived_tax_num and source.

    The contract's number comes first, if the customer has an account on that contract, then the customer's own.
    """
    number = lambda name: blank_to_null(F.upper(F.trim(name)))
    on_contract = (ord_accounts.where(F.col("contract_id").isNotNull()).select("contract_id", "account_id").distinct()
                   .join(accounts.select("account_id", "cust_id"), "account_id").select("contract_id", "cust_id").distinct())
    agreed = contracts.select("contract_id", number("personal_tax_num").alias("contract_tax")).where(F.col("contract_tax").isNotNull())
    by_contract = on_contract.join(agreed, "contract_id")
    by_customer = (ord_customers.select("cust_id", "ord_cust_id", number("personal_tax_num").alias("tax"))
                   .where(F.col("cust_id").isNotNull() & F.col("tax").isNotNull())
                   .groupBy("cust_id").agg(F.min_by("tax", "ord_cust_id").alias("customer_tax")))
    source = F.when(F.col("contract_tax").isNotNull(), F.lit("CONTRACT")).when(F.col("customer_tax").isNotNull(), F.lit("CUSTOMER"))
    return (pairs.join(by_contract, ["contract_id", "cust_id"], "left").join(by_customer, "cust_id", "left")
            .withColumns({"derived_tax_num": F.coalesce("contract_tax", "customer_tax"), "source": source}).drop("contract_tax", "customer_tax"))


class TaxBackfill(NamedTuple):
    report: DataFrame         # bank_contract_id, derived_tax_num, source, new_tax_num
    bank_contract: DataFrame  # the mandate snapshot with the new numbers


def signatory_tax_backfill(bank_contract: DataFrame, contracts: DataFrame, ord_accounts: DataFrame, accounts: DataFrame,
                           ord_customers: DataFrame) -> TaxBackfill:
    """Fill blank signatory tax numbers of mandates; a number that is there never changes."""
    derived = _tax_numbers(bank_contract, contracts, ord_accounts, accounts, ord_customers)
    stored = F.col("signatory_personal_tax_num")
    derived = derived.withColumn("new_tax_num", F.when(is_blank(stored), F.col("derived_tax_num")).otherwise(stored))
    return TaxBackfill(derived.select("bank_contract_id", "derived_tax_num", "source", "new_tax_num"),
                       derived.withColumn("signatory_personal_tax_num", F.col("new_tax_num")).select(*bank_contract.columns))


class MandateMigration(NamedTuple):
    mandates: DataFrame             # one row per bank and contract with the same document key
    without_signatory: DataFrame    # those whose e-mail matches no contact


def mandate_migration(banks: DataFrame, contracts: DataFrame, ord_accounts: DataFrame, accounts: DataFrame, ord_customers: DataFrame,
                      ord_contacts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> MandateMigration:
    """The first mandates: every customer's bank with every supply contract that carries its document key.

    A mandate ends with the contract's last supply period that has ended, and is active if its bank is.
    """
    key = blank_to_null("document_key").alias("document_key")
    owned = banks.where(F.col("cust_id").isNotNull()).select("bank_id", "cust_id", "status", key)
    ends = contract_history(ord_accounts, contracts, as_of).groupBy("contract_id").agg(F.max("end_date").alias("end_date"))
    pairs = (owned.join(contracts.select("contract_id", "contract_email", key), "document_key").join(ends, "contract_id", "left")
             .withColumn("bank_contract_id", F.struct("bank_id", "contract_id")))
    signers = signatory_resolve(pairs.withColumnRenamed("contract_email", "signatory_email"), ord_contacts, ord_customers)
    mandates = (_tax_numbers(pairs, contracts, ord_accounts, accounts, ord_customers).join(signers, "bank_contract_id", "left")
                .select("bank_id", "contract_id", "cust_id", F.when(F.col("status") == "ACTIVE", F.lit("ACTIVE")).otherwise(F.lit("INACTIVE")).alias("status"),
                        "end_date", F.col("ord_contact_id").alias("signatory_contact_id"), F.col("derived_tax_num").alias("signatory_tax_num")))
    return MandateMigration(mandates, mandates.where(F.col("signatory_contact_id").isNull()).select("bank_id", "contract_id", "cust_id"))
