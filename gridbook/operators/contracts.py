"""Supply contracts: new ones for orders, their history per account, amendments and green rates."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridbook.functions.common import DEFAULT_AS_OF, as_of_date, as_of_ts, is_blank
from gridbook.functions.ids import new_ids
from gridbook.functions.running import running_extreme
from gridbook.operators.orders import distinct_orders
from gridbook.session import stored


# --- history per account -------------------------------------------------------------

def contract_history(ord_accounts: DataFrame, contracts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The supply periods of each account under each of its contracts.

    Orders sent to the retailer's system bring their contract to the account in id
    order (green upgrades don't).  A new contract ends the open one on the day before its start, though not
    before the open one's own start; a contract that returns is reopened from its first start.  So a contract
    ends by the account's next order after the last one that names it, and no replay of the orders is needed.
    """
    upgrade = F.coalesce(F.col("sale_type") == "GREEN_UPGRADE", F.lit(False))
    events = (distinct_orders(ord_accounts.where((F.col("status") == "SENT_ESCO") & F.col("account_id").isNotNull() & ~upgrade))
              .select("ord_account_id", "account_id", "contract_id")
              .join(contracts.select("contract_id", F.coalesce("start_date", as_of_date(as_of)).alias("start_date")), "contract_id"))
    followed = running_extreme(events, "account_id", "ord_account_id", F.struct("ord_account_id", "start_date"), "next", kind="min", following=True)
    last = followed.groupBy("account_id", "contract_id").agg(F.first("start_date").alias("start_date"), F.max_by("next", "ord_account_id").alias("next"))
    end = F.greatest(F.date_sub("next.start_date", 1), F.col("start_date"))
    return last.select("account_id", "contract_id", "start_date", F.when(F.col("next").isNotNull(), end).alias("end_date"))


def account_green_backfill(accounts: DataFrame, ord_accounts: DataFrame, contracts: DataFrame,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Green rates for accounts that have none although a contract in force today was sold as green.

    The rate is the one most accounts of the same retailer, utility and commodity carry (on ties the lowest code).
    """
    today = as_of_date(as_of)
    green = ord_accounts.where(F.col("sale_type") == "GREEN_NEW").select("contract_id").distinct()
    current = (contract_history(ord_accounts, contracts, as_of)
               .where((F.col("start_date") < today) & (F.col("end_date").isNull() | (F.col("end_date") > today)))
               .join(green, "contract_id", "left_semi").select("account_id").distinct())
    market = ["esco_code", "utility_code", "commodity"]
    rates = (accounts.where(F.col("green_rate_code").isNotNull()).groupBy(*market, "green_rate_code").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*market).agg(F.min_by("green_rate_code", F.struct(-F.col("n"), F.col("green_rate_code"))).alias("green_rate_code")))
    return (accounts.where(F.col("green_rate_code").isNull()).select("account_id", *market).join(current, "account_id", "left_semi")
            .join(rates, market).select("account_id", "green_rate_code"))


# --- amendments ----------------------------------------------------------------------

class ContractAmendments(NamedTuple):
    report: DataFrame            # one row per amended account and contract
    mandate_requests: DataFrame  # requests for mandate_create
    accounts: DataFrame          # the account snapshot, with the contract's tax numbers
    contracts: DataFrame         # the contract snapshot, with the change flags of applied contracts cleared
    history: DataFrame           # the contract history with the new links


def contract_amendments(ord_accounts: DataFrame, contracts: DataFrame, accounts: DataFrame,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> ContractAmendments:
    """Apply signed and complete supply contracts to the accounts of their orders.

    A changed bank account asks for a new mandate, changed account data go to the account (not while it is active
    or being enrolled), a contract the account doesn't have yet is linked, and a rejected enrolment
    is sent again.  Of several contracts that change one account, the one with the highest id gives the data.
    All tables follow from the one report.
    """
    offered = (distinct_orders(ord_accounts).where(F.col("bank_type").isNotNull() & ~F.col("status").isin("NEW", "SEND_CUST", "SEND_ESCO"))
               .groupBy("account_id", "contract_id").agg(F.max_by(F.struct("bank_type", "bank_account_name"), "ord_account_id").alias("bank")))
    complete = contracts.where(F.col("status").isin("PENDING", "ACTIVE") & F.coalesce("personal_tax_num", "business_tax_num").isNotNull())
    for needed in ("signed_date", "start_date", "bank_account", "account_num", "facility"):
        complete = complete.where(F.col(needed).isNotNull())
    terms = complete.select("contract_id", "bank_change_flag", "account_change_flag", "signed_date", "document_key", "contract_email",
                            "signatory_ord_contact_id", "bank_account",
                            F.struct("account_num", "facility", "personal_tax_num", "business_tax_num").alias("data"))
    in_supply = F.coalesce(F.col("account_status").isin("ACTIVE", "ENROLL_SENT"), F.lit(False))
    history = contract_history(ord_accounts, contracts, as_of)
    linked = history.select("account_id", "contract_id", F.lit(True).alias("linked"))
    pairs = (offered.join(terms, "contract_id").join(accounts.select("account_id", "cust_id", F.col("status").alias("account_status")), "account_id")
             .where(~(F.col("account_change_flag") & in_supply)).join(linked, ["account_id", "contract_id"], "left")
             .withColumn("add_link", F.col("linked").isNull())
             .where(F.col("add_link") | F.col("bank_change_flag") | F.col("account_change_flag")))
    pairs = stored(pairs, "amendments")  # all tables start from these rows
    rejected = F.col("account_status") == "ENROLL_REJECTED"
    report = pairs.select("account_id", "contract_id", F.col("bank_change_flag").alias("request_mandate"),
                          F.col("account_change_flag").alias("update_account"), "add_link",
                          F.when(rejected, F.lit("RESENT_ESCO")).otherwise(F.col("account_status")).alias("new_status"))
    requests = new_ids(pairs.where("bank_change_flag"), ["contract_id", "account_id"], F.lit(0), "request_id").select(
        "request_id", "cust_id", "bank.bank_type", "bank_account", "bank.bank_account_name", F.col("signatory_ord_contact_id").alias("signatory_contact_id"),
        F.col("contract_email").alias("signatory_email"), "document_key", "signed_date")
    changes = pairs.groupBy("account_id").agg(
        F.max_by("data", F.when(F.col("account_change_flag"), F.col("contract_id"))).alias("data"), F.max(F.coalesce(rejected, F.lit(False))).alias("resend"))
    amended = (accounts.join(changes, "account_id", "left")
               .withColumns({"account_num": F.coalesce("data.account_num", "account_num"), "facility": F.coalesce("data.facility", "facility"),
                             "status": F.when(F.col("resend"), F.lit("RESENT_ESCO")).otherwise(F.col("status")),
                             "personal_tax_num": F.col("data.personal_tax_num"), "business_tax_num": F.col("data.business_tax_num")})
               .select(*accounts.columns, "personal_tax_num", "business_tax_num"))
    applied = pairs.where(F.col("bank_change_flag") | F.col("account_change_flag")).select("contract_id", F.lit(True).alias("applied")).distinct()
    kept = lambda flag: F.col(flag) & F.col("applied").isNull()
    cleared = (contracts.join(applied, "contract_id", "left")
               .withColumns({flag: kept(flag) for flag in ("bank_change_flag", "account_change_flag")}).select(*contracts.columns))
    return ContractAmendments(report, requests, amended, cleared, _linked_history(history, pairs.where("add_link"), as_of))


def _linked_history(history: DataFrame, pairs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The history with contracts linked in id order: each follows the account's latest end, and only the last stays open."""
    closed = F.greatest(F.date_sub(as_of_date(as_of), 1), F.col("start_date"))
    linked = pairs.groupBy("account_id").agg(F.array_sort(F.collect_set("contract_id")).alias("added"))
    before = (history.join(linked.select("account_id", F.lit(True).alias("ends")), "account_id", "left")
              .withColumn("end_date", F.when(F.col("ends"), F.coalesce("end_date", closed)).otherwise(F.col("end_date"))).drop("ends"))
    latest = before.join(linked, "account_id", "left_semi").groupBy("account_id").agg(F.date_add(F.max("end_date"), 1).alias("free"))
    start = F.date_add(F.coalesce("free", as_of_date(as_of)), F.col("n"))
    new = (linked.join(latest, "account_id", "left").select("account_id", "free", F.size("added").alias("count"), F.posexplode("added").alias("n", "contract_id"))
           .select("account_id", "contract_id", start.alias("start_date"), F.when(F.col("n") < F.col("count") - 1, start).alias("end_date")))
    return before.select("account_id", "contract_id", "start_date", "end_date").unionByName(new)


# --- contracts for new orders ----------------------------------------------------------

class ContractIntake(NamedTuple):
    report: DataFrame     # one row per order without an open contract
    contracts: DataFrame  # the contracts to append, status NEW
    orders: DataFrame     # the order snapshot with the links to the new contracts
    rejects: DataFrame    # orders that get no contract, with the reason


def intake_contract_requests(ord_accounts: DataFrame, ord_customers: DataFrame, ord_contacts: DataFrame, contracts: DataFrame,
                             products: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> ContractIntake:
    """Open a supply contract for each new order that has no open one.

    ``products`` (product_id, esco_code, utility_code) are those on sale; an order gets the lowest one of its retailer and
    utility.  The contract goes to the e-mail of the order customer's addressee (contact type WL).
    """
    is_open = contracts.where(F.col("end_date").isNull()).select("contract_id")
    orders = distinct_orders(ord_accounts.where(F.col("status") == "NEW")).join(is_open, "contract_id", "left_anti")
    addressee = (ord_contacts.where(F.col("contact_type") == "WL").groupBy("ord_cust_id")
                 .agg(F.min_by(F.coalesce("email1", "email2"), "ord_contact_id").alias("email")))
    customers = ord_customers.select("ord_cust_id", "personal_tax_num", "business_tax_num", F.lit(True).alias("known"))
    on_sale = products.groupBy("esco_code", "utility_code").agg(F.min("product_id").cast("bigint").alias("product"))
    df = orders.join(customers, "ord_cust_id", "left").join(addressee, "ord_cust_id", "left").join(on_sale, ["esco_code", "utility_code"], "left")
    reason = (F.when(F.col("known").isNull(), F.lit("NO_CUSTOMER")).when(is_blank("email"), F.lit("NO_EMAIL"))
              .when(F.col("product").isNull(), F.lit("NO_PRODUCT")))
    df = df.withColumn("reason", reason)
    created = F.col("reason").isNull()
    report = df.select("ord_account_id", F.when(created, F.lit("CREATED")).when(F.col("reason") == "NO_EMAIL", F.lit("REJECTED"))
                       .otherwise(F.lit("FAILED_INSERT")).alias("outcome"),
                       F.when(created, F.col("email")).alias("contract_email"), F.when(created, F.col("product")).alias("product_id"))
    last = F.broadcast(contracts.agg(F.coalesce(F.max("contract_id"), F.lit(0)).alias("_last")))
    new = new_ids(df.where(created).drop("contract_id").crossJoin(last), ["ord_account_id"], F.col("_last"), "contract_id")
    given: dict[str, Column] = {
        "status": F.lit("NEW"), "contract_email": F.col("email"), "start_date": F.col("signup_date"), "bank_change_flag": F.lit(False),
        "account_change_flag": F.lit(False), "inserted_ts": as_of_ts(as_of)}
    copied = ("contract_id", "commodity", "facility", "account_num", "bank_account", "personal_tax_num", "business_tax_num")
    none = lambda f: F.lit(None).cast(f.dataType)
    rows = new.select(*[(F.col(f.name) if f.name in copied else given.get(f.name, none(f))).alias(f.name) for f in contracts.schema])
    links = new.select("ord_account_id", F.col("contract_id").alias("_new"))
    linked = (ord_accounts.join(links, "ord_account_id", "left").withColumn("contract_id", F.coalesce("_new", "contract_id").cast(T.LongType()))
              .select(*ord_accounts.columns))
    return ContractIntake(report, rows, linked, df.where(~created).select("ord_account_id", "reason"))
