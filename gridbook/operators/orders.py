"""Sales-order intake, validation and de-duplication.

Staged orders arrive from the sales front end with repeats, padded values and
missing codes.  Intake conforms them with defaults and lookups; validation
checks fields, flags repeated sales of one supply point and routes every open
order to its next status.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridbook.functions.common import OPEN_ORDER_STATUSES, blank_to_null, bounded_broadcast, error_list, is_blank

KEY = ["utility_code", "esco_code", "commodity", "account_num_key"]


def distinct_orders(ord_accounts: DataFrame) -> DataFrame:
    """One row per order id: verbatim repeats of an order share its id, so the id alone de-duplicates."""
    return ord_accounts.dropDuplicates(["ord_account_id"])


def with_account_key(df: DataFrame) -> DataFrame:
    """Add ``account_num_key`` (account number without trailing spaces)."""
    return df.withColumn("account_num_key", F.rtrim("account_num"))


def _key_complete() -> Column:
    return F.col("utility_code").isNotNull() & F.col("esco_code").isNotNull() & F.col("commodity").isNotNull() \
        & F.col("account_num_key").isNotNull()


def is_upgrade() -> Column:
    return F.coalesce(F.col("sale_type") == "GREEN_UPGRADE", F.lit(False))


# --- ingest -----------------------------------------------------------------------

def ingest_sales_orders(ord_accounts: DataFrame) -> DataFrame:
    """The order table: one row per order id, every source column, plus the right-trimmed account number."""
    return distinct_orders(ord_accounts).withColumn("account_num_clean", F.rtrim("account_num"))


INGEST_SALES_ORDERS_SQL = """
SELECT DISTINCT ord_account_id, ord_cust_id, utility_code, account_num, rtrim(account_num) AS account_num_clean, status
FROM ord_accounts
"""


# --- intake -----------------------------------------------------------------------

# Title codes known to the contact table.
KNOWN_TITLES = ("MR", "MRS", "MS", "DR")


def intake_conform_contacts(ord_contacts: DataFrame, known_titles: tuple[str, ...] = KNOWN_TITLES) -> DataFrame:
    """Map each staged contact title to a known code, OTHER when unmatched or missing."""
    t = F.upper(F.trim("title"))
    return ord_contacts.select("ord_contact_id", F.when(t.isin(*known_titles), t).otherwise(F.lit("OTHER")).alias("title_code"))


INTAKE_CONFORM_CONTACTS_SQL = """
SELECT ord_contact_id,
       CASE WHEN upper(trim(title)) IN ('MR', 'MRS', 'MS', 'DR') THEN upper(trim(title)) ELSE 'OTHER' END AS title_code
FROM ord_contacts
"""

DEFAULT_ESCO = "HELIOS_ENERGIA"


class IntakeDefaults(NamedTuple):
    report: DataFrame
    orders: DataFrame
    customers: DataFrame


def intake_order_defaults(ord_accounts: DataFrame, ord_customers: DataFrame, default_esco: str = DEFAULT_ESCO) -> IntakeDefaults:
    """Fill a missing retailer on orders and customers; upper-case customer tax numbers; trim addresses."""
    esco = F.coalesce(blank_to_null("esco_code"), F.lit(default_esco))
    orders = distinct_orders(ord_accounts).withColumn("esco_code", esco)
    customers = (ord_customers.withColumn("esco_code", esco)
                 .withColumn("personal_tax_num", F.upper(F.trim("personal_tax_num")))
                 .withColumn("address", F.trim("address")))
    report = orders.select(F.lit("ORDER").alias("entity"), F.col("ord_account_id").alias("entity_id"), "esco_code",
                           F.lit(None).cast("string").alias("personal_tax_num"), F.lit(None).cast("string").alias("address")) \
        .unionByName(customers.select(F.lit("CUSTOMER").alias("entity"), F.col("ord_cust_id").alias("entity_id"),
                                      "esco_code", "personal_tax_num", "address"))
    return IntakeDefaults(report, orders, customers)


INTAKE_ORDER_DEFAULTS_SQL = """
SELECT DISTINCT 'ORDER' AS entity, ord_account_id AS entity_id,
       CASE WHEN esco_code IS NULL OR trim(esco_code) = '' THEN 'HELIOS_ENERGIA' ELSE esco_code END AS esco_code,
       CAST(NULL AS VARCHAR) AS personal_tax_num, CAST(NULL AS VARCHAR) AS address
FROM ord_accounts
UNION ALL
SELECT 'CUSTOMER', ord_cust_id,
       CASE WHEN esco_code IS NULL OR trim(esco_code) = '' THEN 'HELIOS_ENERGIA' ELSE esco_code END,
       upper(trim(personal_tax_num)), trim(address)
FROM ord_customers
"""

# The plain sale type (not green, winback or retention) of every facility and commodity.
PLAIN_SALE_TYPE = "NEW_SALE"


def intake_sale_type(ord_accounts: DataFrame, plain_sale_type: str = PLAIN_SALE_TYPE) -> DataFrame:
    """Fill a missing sale type with the plain one."""
    return distinct_orders(ord_accounts).select("ord_account_id", F.coalesce("sale_type", F.lit(plain_sale_type)).alias("sale_type_filled"))


INTAKE_SALE_TYPE_SQL = """
SELECT DISTINCT ord_account_id, coalesce(sale_type, 'NEW_SALE') AS sale_type_filled FROM ord_accounts
"""

DEFAULT_LANGUAGE = "IT"


def intake_inherit_attributes(ord_accounts: DataFrame, ord_customers: DataFrame, default_language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """An order's language: its order customer's, else the retailer default."""
    langs = ord_customers.select("ord_cust_id", F.col("language_code").alias("_lang"))
    return (distinct_orders(ord_accounts).select("ord_account_id", "ord_cust_id").join(langs, "ord_cust_id", "left")
            .select("ord_account_id", F.coalesce("_lang", F.lit(default_language)).alias("language_code")))


INTAKE_INHERIT_ATTRIBUTES_SQL = """
SELECT o.ord_account_id, coalesce(c.language_code, 'IT') AS language_code
FROM (SELECT DISTINCT ord_account_id, ord_cust_id FROM ord_accounts) o
LEFT JOIN ord_customers c ON c.ord_cust_id = o.ord_cust_id
"""


def intake_prefix_lookup(orders: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Fill a missing sub-utility from the longest prefix of ``prefixes`` that starts the account number.

    ``prefixes`` has utility_code, commodity, prefix, sub_utility_code.  It is
    a lookup table bounded by the number of utilities, so it is broadcast
    after a size check and joined on (utility, commodity) with a
    ``startswith`` condition; the longest match wins per order.
    """
    p = bounded_broadcast(prefixes.select("utility_code", "commodity", "prefix", F.col("sub_utility_code").alias("_sub")), 100_000)
    o = orders.select("ord_account_id", "utility_code", "commodity", "account_num", "sub_utility_code")
    cand = (o.where(F.col("sub_utility_code").isNull()).join(p, ["utility_code", "commodity"])
            .where(F.col("account_num").startswith(F.col("prefix"))))
    best = cand.groupBy("ord_account_id").agg(F.max_by("_sub", F.struct(F.length("prefix"), "prefix")).alias("_best"))
    return (o.join(best, "ord_account_id", "left")
            .select("ord_account_id", F.coalesce("sub_utility_code", "_best").alias("sub_utility_code"),
                    (F.col("sub_utility_code").isNull() & F.col("_best").isNotNull()).alias("filled")))


class SyncBatch(NamedTuple):
    batch: DataFrame      # the rows taken, with their rank
    downstream: DataFrame  # the copies to append downstream
    source: DataFrame     # the source snapshot with taken rows SYNCED


def intake_sync_batch(ord_customers: DataFrame, limit: int = 500) -> SyncBatch:
    """Take at most ``limit`` NEW staged customers, lowest id first, and mark them SYNCED.

    ``orderBy().limit()`` is a distributed top-k (each partition keeps its
    own ``limit`` smallest ids), so only ``limit`` rows ever meet in one task.
    """
    taken = ord_customers.where(F.col("status") == "NEW").orderBy("ord_cust_id").limit(limit)
    batch = taken.select("ord_cust_id", F.row_number().over(Window.orderBy("ord_cust_id")).cast("int").alias("batch_rank"),
                         F.lit("SYNCED").alias("new_status"))
    downstream = taken.withColumn("status", F.lit("SYNCED"))
    ids = batch.select("ord_cust_id", F.lit(True).alias("_taken"))
    source = (ord_customers.join(F.broadcast(ids), "ord_cust_id", "left")
              .withColumn("status", F.when(F.col("_taken"), F.lit("SYNCED")).otherwise(F.col("status"))).drop("_taken"))
    return SyncBatch(batch, downstream, source)


INTAKE_SYNC_BATCH_SQL = """
SELECT ord_cust_id, CAST(row_number() OVER (ORDER BY ord_cust_id) AS INTEGER) AS batch_rank, 'SYNCED' AS new_status
FROM (SELECT ord_cust_id FROM ord_customers WHERE status = 'NEW' ORDER BY ord_cust_id LIMIT 500)
"""


# --- field checks -------------------------------------------------------------------

def open_orders(ord_accounts: DataFrame) -> DataFrame:
    return with_account_key(distinct_orders(ord_accounts).where(F.col("status").isin(*OPEN_ORDER_STATUSES)))


def usual_account_num_length(accounts: DataFrame) -> DataFrame:
    """Most frequent right-trimmed account-number length per (utility, commodity); ties take the longer."""
    lengths = (accounts.select("utility_code", "commodity", F.length(F.rtrim("account_num")).alias("len"))
               .groupBy("utility_code", "commodity", "len").agg(F.count(F.lit(1)).alias("n")))
    return (lengths.groupBy("utility_code", "commodity").agg(F.max(F.struct("n", "len")).alias("_m"))
            .select("utility_code", "commodity", F.col("_m.len").alias("usual_len")))


def order_field_errors(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``field_errors``: gas use type and meter, missing or wrongly sized account number."""
    usual = usual_account_num_length(accounts)
    gas = F.col("commodity") == "GAS"
    df = orders.join(usual, ["utility_code", "commodity"], "left")
    errors = error_list(
        (gas & F.col("gas_use_type").isNull(), "MISSING_GAS_USE_TYPE"),
        (gas & is_blank("meter_num"), "MISSING_METER_NUM"),
        (is_blank("account_num"), "MISSING_ACCOUNT_NUM"),
        (F.col("usual_len").isNotNull() & (F.length(F.rtrim("account_num")) != F.col("usual_len")), "BAD_ACCOUNT_NUM_LENGTH"),
    )
    return df.withColumn("field_errors", errors).drop("usual_len")


def order_field_checks(ord_accounts: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per open order and field error."""
    return (order_field_errors(open_orders(ord_accounts), accounts)
            .select("ord_account_id", F.explode("field_errors").alias("error_code")))


ORDER_FIELD_CHECKS_SQL = """
WITH o AS (SELECT DISTINCT * FROM ord_accounts WHERE status IN ('NEW', 'SEND_CUST', 'UPDATE_ESCO')),
l AS (SELECT utility_code, commodity, length(rtrim(account_num)) AS len, count(*) AS n FROM accounts GROUP BY 1, 2, 3),
u AS (SELECT utility_code, commodity, arg_max(len, (n, len)) AS usual_len FROM l GROUP BY 1, 2),
e AS (
  SELECT ord_account_id, 'MISSING_GAS_USE_TYPE' AS error_code FROM o WHERE commodity = 'GAS' AND gas_use_type IS NULL
  UNION ALL SELECT ord_account_id, 'MISSING_METER_NUM' FROM o WHERE commodity = 'GAS' AND (meter_num IS NULL OR trim(meter_num) = '')
  UNION ALL SELECT ord_account_id, 'MISSING_ACCOUNT_NUM' FROM o WHERE account_num IS NULL OR trim(account_num) = ''
  UNION ALL SELECT o.ord_account_id, 'BAD_ACCOUNT_NUM_LENGTH' FROM o
    JOIN u ON u.utility_code = o.utility_code AND u.commodity = o.commodity
    WHERE length(rtrim(o.account_num)) <> u.usual_len
)
SELECT ord_account_id, error_code FROM e
"""


def order_readiness(ord_accounts: DataFrame) -> DataFrame:
    """Orders waiting for the customer or the retailer: SEND_ESCO when bank details and signature are complete."""
    o = distinct_orders(ord_accounts).where(F.col("status").isin("SEND_CUST", "SEND_ESCO"))
    complete = F.col("bank_type").isNotNull() & ~is_blank("bank_account") & F.coalesce(F.col("signed_flag"), F.lit(False))
    new = F.when(complete, F.lit("SEND_ESCO")).otherwise(F.lit("SEND_CUST"))
    return o.select("ord_account_id", F.col("status").alias("old_status"), new.alias("new_status"),
                    (F.col("status") != new).alias("changed"))


ORDER_READINESS_SQL = """
WITH o AS (SELECT DISTINCT ord_account_id, status, bank_type, bank_account, signed_flag FROM ord_accounts
           WHERE status IN ('SEND_CUST', 'SEND_ESCO')),
r AS (SELECT ord_account_id, status AS old_status,
             CASE WHEN bank_type IS NOT NULL AND bank_account IS NOT NULL AND trim(bank_account) <> ''
                       AND coalesce(signed_flag, false) THEN 'SEND_ESCO' ELSE 'SEND_CUST' END AS new_status FROM o)
SELECT ord_account_id, old_status, new_status, old_status <> new_status AS changed FROM r
"""


# --- duplicate passes ---------------------------------------------------------------

def _flag_all_but_highest(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows of each group other than its highest order id, with the survivor's id.

    The survivor per group comes from a partial aggregate, and the rows are
    joined back to it, so a very common key is never sorted in one task.
    """
    keep = df.groupBy(*group_cols).agg(F.max("ord_account_id").alias("kept_ord_account_id"))
    return df.join(keep, group_cols).where(F.col("ord_account_id") != F.col("kept_ord_account_id"))


def order_batch_duplicates(ord_accounts: DataFrame) -> DataFrame:
    """Repeated non-upgrade open orders on one account key: all but the newest are flagged."""
    o = open_orders(ord_accounts).where(~is_upgrade() & _key_complete())
    return _flag_all_but_highest(o, KEY).select("ord_account_id", "utility_code", "account_num", "kept_ord_account_id")


_DUP_SQL = """
WITH o AS (SELECT DISTINCT ord_account_id, utility_code, esco_code, commodity, account_num, rtrim(account_num) AS k, sale_type
           FROM ord_accounts WHERE status IN ('NEW', 'SEND_CUST', 'UPDATE_ESCO')
             AND utility_code IS NOT NULL AND esco_code IS NOT NULL AND commodity IS NOT NULL AND account_num IS NOT NULL),
g AS (SELECT *, max(ord_account_id) OVER (PARTITION BY utility_code, esco_code, commodity, k) AS kept_ord_account_id
      FROM o WHERE {cond})
"""

ORDER_BATCH_DUPLICATES_SQL = _DUP_SQL.format(cond="sale_type IS DISTINCT FROM 'GREEN_UPGRADE'") + """
SELECT ord_account_id, utility_code, account_num, kept_ord_account_id FROM g WHERE ord_account_id <> kept_ord_account_id
"""


def order_green_duplicates(ord_accounts: DataFrame) -> DataFrame:
    """Repeated green-upgrade open orders on one account key: all but the newest are flagged."""
    o = open_orders(ord_accounts).where(is_upgrade() & _key_complete())
    return _flag_all_but_highest(o, KEY).select("ord_account_id", "account_num", "kept_ord_account_id")


ORDER_GREEN_DUPLICATES_SQL = _DUP_SQL.format(cond="sale_type = 'GREEN_UPGRADE'") + """
SELECT ord_account_id, account_num, kept_ord_account_id FROM g WHERE ord_account_id <> kept_ord_account_id
"""

PREFIX_MARKET = "IT"
PREFIX_LENGTH = 14


def order_prefix_duplicates(ord_accounts: DataFrame, market_settings: DataFrame, market: str = PREFIX_MARKET,
                            prefix_length: int = PREFIX_LENGTH) -> DataFrame:
    """Second pass for one market: open non-upgrade orders grouped on the first characters of the number."""
    markets = bounded_broadcast(market_settings.where(F.col("market") == market)
                                .select("esco_code", "utility_code", "commodity").distinct(), 10_000)
    o = (open_orders(ord_accounts).where(~is_upgrade()).join(markets, ["esco_code", "utility_code", "commodity"], "left_semi")
         .withColumn("account_prefix", F.substring("account_num", 1, prefix_length))
         .where(F.col("account_prefix").isNotNull()))
    return _flag_all_but_highest(o, ["utility_code", "esco_code", "commodity", "account_prefix"]).select(
        "ord_account_id", "account_prefix", "kept_ord_account_id")


ORDER_PREFIX_DUPLICATES_SQL = """
WITH o AS (SELECT DISTINCT a.ord_account_id, a.utility_code, a.esco_code, a.commodity, substr(a.account_num, 1, 14) AS account_prefix
           FROM ord_accounts a
           JOIN market_settings s ON s.esco_code = a.esco_code AND s.utility_code = a.utility_code AND s.commodity = a.commodity
           WHERE s.market = 'IT' AND a.status IN ('NEW', 'SEND_CUST', 'UPDATE_ESCO')
             AND a.sale_type IS DISTINCT FROM 'GREEN_UPGRADE' AND a.account_num IS NOT NULL),
g AS (SELECT *, max(ord_account_id) OVER (PARTITION BY utility_code, esco_code, commodity, account_prefix) AS kept_ord_account_id FROM o)
SELECT ord_account_id, account_prefix, kept_ord_account_id FROM g WHERE ord_account_id <> kept_ord_account_id
"""

HOLDING_EXCLUDED = ("NEW", "SEND_CUST", "SEND_ESCO")
GREEN_SALE_TYPES = ("GREEN_NEW", "GREEN_UPGRADE")


def order_prior_sale_flags(ord_accounts: DataFrame) -> DataFrame:
    """Open orders whose account key another order already holds beyond the open states."""
    orders = with_account_key(distinct_orders(ord_accounts))
    holders = (orders.where(F.col("status").isNotNull() & ~F.col("status").isin(*HOLDING_EXCLUDED) & _key_complete())
               .withColumn("_green", F.coalesce(F.col("sale_type").isin(*GREEN_SALE_TYPES), F.lit(False)))
               .groupBy(*KEY).agg(F.min("ord_account_id").alias("_lo"), F.max("ord_account_id").alias("_hi"),
                                  F.min(F.when(F.col("_green"), F.col("ord_account_id"))).alias("_glo"),
                                  F.max(F.when(F.col("_green"), F.col("ord_account_id"))).alias("_ghi")))
    cand = orders.where(F.col("status").isin("NEW", "SEND_CUST")).join(holders, KEY)
    oid = F.col("ord_account_id")
    other = (F.col("_lo") != oid) | (F.col("_hi") != oid)
    green_other = F.col("_glo").isNotNull() & ((F.col("_glo") != oid) | (F.col("_ghi") != oid))
    flags = cand.select("ord_account_id", (~is_upgrade() & other).alias("prior_sale_flag"),
                        (is_upgrade() & green_other).alias("prior_green_flag"))
    return flags.where(F.col("prior_sale_flag") | F.col("prior_green_flag"))


ORDER_PRIOR_SALE_FLAGS_SQL = """
WITH o AS (SELECT DISTINCT ord_account_id, utility_code, esco_code, commodity, rtrim(account_num) AS k, status, sale_type
           FROM ord_accounts),
c AS (SELECT * FROM o WHERE status IN ('NEW', 'SEND_CUST')),
h AS (SELECT * FROM o WHERE status IS NOT NULL AND status NOT IN ('NEW', 'SEND_CUST', 'SEND_ESCO')),
f AS (
  SELECT c.ord_account_id,
    c.sale_type IS DISTINCT FROM 'GREEN_UPGRADE' AND EXISTS (
      SELECT 1 FROM h WHERE h.utility_code = c.utility_code AND h.esco_code = c.esco_code AND h.commodity = c.commodity
        AND h.k = c.k AND h.ord_account_id <> c.ord_account_id) AS prior_sale_flag,
    c.sale_type IS NOT DISTINCT FROM 'GREEN_UPGRADE' AND EXISTS (
      SELECT 1 FROM h WHERE h.utility_code = c.utility_code AND h.esco_code = c.esco_code AND h.commodity = c.commodity
        AND h.k = c.k AND h.ord_account_id <> c.ord_account_id AND h.sale_type IN ('GREEN_NEW', 'GREEN_UPGRADE')) AS prior_green_flag
  FROM c
)
SELECT * FROM f WHERE prior_sale_flag OR prior_green_flag
"""


# --- rate checks ----------------------------------------------------------------------

def order_rate_checks(orders: DataFrame, contract_items: DataFrame) -> DataFrame:
    """Errors for contract items lacking what the order's bill type needs.

    ``contract_items`` has contract_id, item_id, bill_type, rate_class and
    rate.  Bill types containing RATE_CLASS need a rate class on every item;
    the others need a rate.  One row per order and error code.
    """
    items = contract_items.withColumn(
        "_missing",
        F.when(F.col("bill_type").contains("RATE_CLASS"), is_blank("rate_class")).otherwise(F.col("rate").isNull()))
    per_contract = items.groupBy("contract_id").agg(
        F.max(F.when(F.col("bill_type").contains("RATE_CLASS"), F.col("_missing"))).alias("_no_class"),
        F.max(F.when(~F.col("bill_type").contains("RATE_CLASS"), F.col("_missing"))).alias("_no_rate"))
    df = orders.select("ord_account_id", "contract_id").join(per_contract, "contract_id")
    errs = error_list((F.col("_no_class"), "MISSING_RATE_CLASS"), (F.col("_no_rate"), "MISSING_RATE"))
    return df.select("ord_account_id", F.explode(errs).alias("error_code"))


# --- routing ---------------------------------------------------------------------------

class Validation(NamedTuple):
    orders: DataFrame     # one row per open order: old and new status, all errors, message
    error_log: DataFrame  # one row per order and error


def readiness_status() -> Column:
    """Status after the readiness step, as a column over one order row."""
    complete = F.col("bank_type").isNotNull() & ~is_blank("bank_account") & F.coalesce(F.col("signed_flag"), F.lit(False))
    return (F.when(F.col("status").isin("SEND_CUST", "SEND_ESCO"),
                   F.when(complete, F.lit("SEND_ESCO")).otherwise(F.lit("SEND_CUST")))
            .otherwise(F.col("status")))


def duplicate_codes(orders: DataFrame, market_settings: DataFrame) -> DataFrame:
    """Duplicate and prior-sale codes of every open order, from two aggregates over distinct orders.

    One aggregate on the account key yields the survivors of the batch and
    green passes and the holders for the prior-sale flags; a second one on the
    account-number prefix serves the prefix pass.  The results equal the
    separate passes (``order_batch_duplicates``, ``order_green_duplicates``,
    ``order_prior_sale_flags``, ``order_prefix_duplicates``).
    """
    oid = F.col("ord_account_id")
    is_open = F.col("status").isin(*OPEN_ORDER_STATUSES)
    holder = F.col("status").isNotNull() & ~F.col("status").isin(*HOLDING_EXCLUDED)
    green_type = F.coalesce(F.col("sale_type").isin(*GREEN_SALE_TYPES), F.lit(False))
    keyed = orders.where(_key_complete())
    g = keyed.groupBy(*KEY).agg(
        F.max(F.when(is_open & ~is_upgrade(), oid)).alias("_keep_plain"),
        F.max(F.when(is_open & is_upgrade(), oid)).alias("_keep_green"),
        F.min(F.when(holder, oid)).alias("_lo"), F.max(F.when(holder, oid)).alias("_hi"),
        F.min(F.when(holder & green_type, oid)).alias("_glo"), F.max(F.when(holder & green_type, oid)).alias("_ghi"))
    markets = bounded_broadcast(market_settings.where(F.col("market") == PREFIX_MARKET)
                                .select("esco_code", "utility_code", "commodity").distinct(), 10_000)
    pkey = ["utility_code", "esco_code", "commodity", "_prefix"]
    prefixed = (orders.where(is_open & ~is_upgrade())
                .join(markets, ["esco_code", "utility_code", "commodity"], "left_semi")
                .withColumn("_prefix", F.substring("account_num", 1, PREFIX_LENGTH))
                .where(F.col("_prefix").isNotNull()))
    p = prefixed.groupBy(*pkey).agg(F.max("ord_account_id").alias("_keep_prefix"))
    pflag = prefixed.join(p, pkey).where(oid != F.col("_keep_prefix")).select("ord_account_id", F.lit(True).alias("_dup_prefix"))
    cand = orders.where(is_open).join(g, KEY, "left").join(pflag, "ord_account_id", "left")
    other = (F.col("_lo") != oid) | (F.col("_hi") != oid)
    green_other = F.col("_glo").isNotNull() & ((F.col("_glo") != oid) | (F.col("_ghi") != oid))
    prior_ok = F.col("status").isin("NEW", "SEND_CUST")
    codes = error_list(
        (~is_upgrade() & (oid != F.col("_keep_plain")), "DUPLICATE_ORDER"),
        (F.col("_dup_prefix"), "DUPLICATE_PREFIX"),
        (is_upgrade() & (oid != F.col("_keep_green")), "DUPLICATE_GREEN"),
        (prior_ok & ~is_upgrade() & other, "PRIOR_SALE"),
        (prior_ok & is_upgrade() & green_other, "PRIOR_GREEN_SALE"),
    )
    return cand.select("ord_account_id", codes.alias("dup_errors"))


def route_orders(orders: DataFrame, accounts: DataFrame, market_settings: DataFrame,
                 customer_errors: DataFrame | None = None, other_errors: DataFrame | None = None) -> Validation:
    """Route distinct, keyed orders (see ``order_validate``)."""
    base = order_field_errors(orders.where(F.col("status").isin(*OPEN_ORDER_STATUSES)), accounts)
    df = base.join(duplicate_codes(orders, market_settings), "ord_account_id", "left")
    if other_errors is not None:
        others = other_errors.groupBy("ord_account_id").agg(F.array_sort(F.collect_set("error_code")).alias("other_errors"))
        df = df.join(others, "ord_account_id", "left")
    else:
        df = df.withColumn("other_errors", F.lit(None).cast("array<string>"))
    if customer_errors is not None:
        cust = customer_errors.groupBy("ord_cust_id").agg(F.min("message").alias("customer_message"))
        df = df.join(cust, "ord_cust_id", "left")
    else:
        df = df.withColumn("customer_message", F.lit(None).cast("string"))
    empty = F.array().cast("array<string>")
    dup_e, oth_e = F.coalesce("dup_errors", empty), F.coalesce("other_errors", empty)
    new_status = (F.when(F.size("field_errors") > 0, F.lit("REVIEW"))
                  .when(F.size(dup_e) > 0, F.lit("DUPLICATE_NEW"))
                  .when((F.size(oth_e) > 0) | F.col("customer_message").isNotNull(), F.lit("REVIEW_NEW"))
                  .otherwise(F.lit("SEND_CUST")))
    all_errors = F.concat("field_errors", dup_e, oth_e)
    message = F.coalesce("customer_message", F.when(F.size(all_errors) > 0, F.array_join(all_errors, ", ")))
    routed = df.select("ord_account_id", "ord_cust_id", F.col("status").alias("old_status"),
                       new_status.alias("new_status"), all_errors.alias("errors"), message.alias("message"))
    log = routed.select("ord_account_id", "new_status", F.explode("errors").alias("error_code"), "message")
    return Validation(routed, log)


def order_validate(ord_accounts: DataFrame, accounts: DataFrame, market_settings: DataFrame,
                   customer_errors: DataFrame | None = None, other_errors: DataFrame | None = None,
                   ord_account_id: int | None = None) -> Validation:
    """Route open orders: field error -> REVIEW, duplicate -> DUPLICATE_NEW, other error -> REVIEW_NEW, else SEND_CUST.

    Duplicate flags come from the three duplicate passes and the prior-sale
    flags.  ``customer_errors`` (ord_cust_id, message) replaces an order's
    message; ``other_errors`` (ord_account_id, error_code) adds non-field
    errors such as rate checks.  With ``ord_account_id`` the one order is
    reported and nothing is routed.
    """
    r = route_orders(with_account_key(distinct_orders(ord_accounts)), accounts, market_settings, customer_errors, other_errors)
    if ord_account_id is None:
        return r
    one = r.orders.where(F.col("ord_account_id") == ord_account_id).withColumn("new_status", F.col("old_status"))
    return Validation(one, r.error_log.where(F.col("ord_account_id") == ord_account_id))


# --- whole runs -------------------------------------------------------------------------

class IntakeRun(NamedTuple):
    orders: DataFrame     # conformed orders
    customers: DataFrame  # conformed customers, the synced batch marked SYNCED
    contacts: DataFrame   # contacts with their title code
    synced: DataFrame     # the customers copied downstream in this run
    report: DataFrame     # one row per order: conformed values and whether its customer was synced


def order_intake_sync(ord_accounts: DataFrame, ord_customers: DataFrame, ord_contacts: DataFrame,
                      default_esco: str = DEFAULT_ESCO, plain_sale_type: str = PLAIN_SALE_TYPE,
                      default_language: str = DEFAULT_LANGUAGE, limit: int = 500) -> IntakeRun:
    """Conform staged orders, customers and contacts, then copy the next batch of NEW customers downstream."""
    d = intake_order_defaults(ord_accounts, ord_customers, default_esco)
    langs = d.customers.select("ord_cust_id", F.col("language_code").alias("_lang"))
    orders = (d.orders.withColumn("sale_type", F.coalesce("sale_type", F.lit(plain_sale_type)))
              .join(langs, "ord_cust_id", "left")
              .withColumn("language_code", F.coalesce("_lang", F.lit(default_language))).drop("_lang"))
    sync = intake_sync_batch(d.customers, limit)
    contacts = ord_contacts.join(intake_conform_contacts(ord_contacts), "ord_contact_id")
    taken = sync.batch.select("ord_cust_id", F.lit(True).alias("customer_synced"))
    report = (orders.join(F.broadcast(taken), "ord_cust_id", "left")
              .select("ord_account_id", "ord_cust_id", "esco_code", "sale_type", "language_code",
                      F.coalesce("customer_synced", F.lit(False)).alias("customer_synced")))
    return IntakeRun(orders, sync.source, contacts, sync.downstream, report)


def order_validation_run(ord_accounts: DataFrame, accounts: DataFrame, market_settings: DataFrame,
                         customer_errors: DataFrame | None = None) -> DataFrame:
    """Readiness first (SEND_CUST <-> SEND_ESCO), then validation and routing of the open orders.

    Because readiness runs before routing, a NEW order reaches SEND_ESCO only
    on a later run.  One row per order whose status changes or that has errors.
    """
    orders = (with_account_key(distinct_orders(ord_accounts))
              .withColumn("_before", F.col("status")).withColumn("status", readiness_status()))
    routed = route_orders(orders, accounts, market_settings, customer_errors).orders
    return (orders.select("ord_account_id", "_before", F.col("status").alias("after_readiness"))
            .join(routed.select("ord_account_id", "new_status", "errors", "message"), "ord_account_id", "left")
            .select("ord_account_id", F.col("_before").alias("old_status"), "after_readiness",
                    F.coalesce("new_status", "after_readiness").alias("new_status"), "errors", "message")
            .where(~F.col("new_status").eqNullSafe(F.col("old_status")) | (F.size(F.coalesce("errors", F.array())) > 0)))
