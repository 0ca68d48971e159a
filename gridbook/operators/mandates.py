"""Banks and direct-debit mandates.

A mandate (``bank_contract``) authorises the retailer to debit one bank account
of a customer; ``account_bank_contract`` links supply accounts to mandates over
validity intervals.  These operators find the active mandate and bank of each
account, derive provider keys, move banks and mandates through their statuses
and prepare the provider work list.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridbook.functions.common import blank_to_null
from gridbook.functions.ids import global_row_number


# --- active mandates and banks ----------------------------------------------

def active_mandates(bank_contract: DataFrame, bank_id: int | None = None, cust_id: int | None = None,
                    bank_contract_id: int | None = None) -> DataFrame:
    """Mandates that are ACTIVE, not ended and attached to a bank; the filters are optional."""
    df = bank_contract.where((F.col("status") == "ACTIVE") & F.col("end_date").isNull() & F.col("bank_id").isNotNull())
    if bank_id is not None:
        df = df.where(F.col("bank_id") == bank_id)
    if cust_id is not None:
        df = df.where(F.col("cust_id") == cust_id)
    if bank_contract_id is not None:
        df = df.where(F.col("bank_contract_id") == bank_contract_id)
    return df


def active_mandates_report(bank_contract: DataFrame) -> DataFrame:
    return active_mandates(bank_contract).select("bank_contract_id", "cust_id", "bank_id", "document_key")


ACTIVE_MANDATES_SQL = """
SELECT bank_contract_id, cust_id, bank_id, document_key
FROM bank_contract
WHERE status = 'ACTIVE' AND end_date IS NULL AND bank_id IS NOT NULL
"""


def active_bank_for_account(account_bank_contract: DataFrame, bank_contract: DataFrame, banks: DataFrame,
                            n: int | None = 1, cust_id: int | None = None) -> DataFrame:
    """Each account's active banks through open mandate links: at most ``n`` banks (NULL or 0 = 100).

    Per (account, bank) the lowest mandate id is kept; per account the ``n``
    lowest bank ids.  For ``n = 1`` a single ``min(struct)`` aggregate does
    both with map-side partial aggregation, so a hot account never gathers
    its links into one sort.
    """
    limit = 100 if not n else n
    links = account_bank_contract.where(F.col("active_flag")).select("account_id", "bank_contract_id")
    mandates = active_mandates(bank_contract, cust_id=cust_id).select("bank_contract_id", "bank_id")
    good_banks = banks.where(F.col("status") == "ACTIVE").select("bank_id")
    joined = links.join(mandates, "bank_contract_id").join(good_banks, "bank_id")
    if limit == 1:
        best = joined.groupBy("account_id").agg(F.min(F.struct("bank_id", "bank_contract_id")).alias("b"))
        return best.select("account_id", F.col("b.bank_id").alias("bank_id"), F.col("b.bank_contract_id").alias("bank_contract_id"))
    per_bank = joined.groupBy("account_id", "bank_id").agg(F.min("bank_contract_id").alias("bank_contract_id"))
    w = Window.partitionBy("account_id").orderBy("bank_id")
    return per_bank.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).drop("_rn")


ACTIVE_BANK_FOR_ACCOUNT_SQL = """
WITH j AS (
  SELECT l.account_id, m.bank_id, min(m.bank_contract_id) AS bank_contract_id
  FROM account_bank_contract l
  JOIN bank_contract m ON m.bank_contract_id = l.bank_contract_id
  JOIN banks b ON b.bank_id = m.bank_id
  WHERE l.active_flag AND m.status = 'ACTIVE' AND m.end_date IS NULL AND m.bank_id IS NOT NULL
    AND b.status = 'ACTIVE'
  GROUP BY l.account_id, m.bank_id
), r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY bank_id) AS rn FROM j)
SELECT account_id, bank_id, bank_contract_id FROM r WHERE rn <= 1
"""


# --- provider registration keys ---------------------------------------------

def bank_reg_keys(bank_contract: DataFrame, banks: DataFrame, ord_customers: DataFrame) -> DataFrame:
    """The bank's registration key, else the customer name (85 characters) + ``_BC_`` + mandate id."""
    names = (ord_customers.where(F.col("cust_id").isNotNull())
             .groupBy("cust_id").agg(F.min_by("cust_name", "ord_cust_id").alias("cust_name")))
    keys = banks.where(F.col("bank_reg_key").isNotNull()).select("bank_id", F.col("bank_reg_key").alias("bank_key"))
    df = (bank_contract.select("bank_contract_id", "cust_id", "bank_id")
          .join(keys, "bank_id", "left").join(names, "cust_id", "left"))
    derived = F.concat(F.substring("cust_name", 1, 85), F.lit("_BC_"), F.col("bank_contract_id").cast("string"))
    return df.select("bank_contract_id", F.coalesce("bank_key", derived).alias("bank_reg_key"))


BANK_REG_KEYS_SQL = """
WITH names AS (
  SELECT cust_id, arg_min(cust_name, ord_cust_id) AS cust_name
  FROM ord_customers WHERE cust_id IS NOT NULL GROUP BY cust_id
)
SELECT m.bank_contract_id,
       coalesce(b.bank_reg_key, substr(n.cust_name, 1, 85) || '_BC_' || CAST(m.bank_contract_id AS VARCHAR)) AS bank_reg_key
FROM bank_contract m
LEFT JOIN banks b ON b.bank_id = m.bank_id AND b.bank_reg_key IS NOT NULL
LEFT JOIN names n ON n.cust_id = m.cust_id
"""


# --- bank status changes ----------------------------------------------------

def bank_refresh(bank_contract: DataFrame, banks: DataFrame) -> DataFrame:
    """Banks reset to NEW by a mandate carrying a new document key; an unchanged key needs review.

    When several mandates name one bank, the highest mandate id decides.
    """
    m = (bank_contract.where(F.col("bank_id").isNotNull() & blank_to_null("document_key").isNotNull())
         .groupBy("bank_id").agg(F.max_by(F.struct("bank_contract_id", "document_key"), "bank_contract_id").alias("m"))
         .select("bank_id", "m.bank_contract_id", F.col("m.document_key").alias("mandate_key")))
    b = banks.select("bank_id", blank_to_null("document_key").alias("bank_key"))
    df = m.join(b, "bank_id")
    same = F.col("bank_key").eqNullSafe(F.col("mandate_key"))
    return df.select("bank_id", "bank_contract_id",
                     F.when(same, F.lit("NEEDS_REVIEW")).otherwise(F.lit("NEW")).alias("new_status"),
                     F.col("mandate_key").alias("document_key"))


BANK_REFRESH_SQL = """
WITH m AS (
  SELECT bank_id, max(bank_contract_id) AS bank_contract_id, arg_max(document_key, bank_contract_id) AS mandate_key
  FROM bank_contract
  WHERE bank_id IS NOT NULL AND document_key IS NOT NULL AND trim(document_key) <> ''
  GROUP BY bank_id
)
SELECT m.bank_id, m.bank_contract_id,
       CASE WHEN (CASE WHEN trim(b.document_key) = '' THEN NULL ELSE b.document_key END) IS NOT DISTINCT FROM m.mandate_key
            THEN 'NEEDS_REVIEW' ELSE 'NEW' END AS new_status,
       m.mandate_key AS document_key
FROM m JOIN banks b ON b.bank_id = m.bank_id
"""


def bank_activate(banks: DataFrame, bank_contract: DataFrame) -> DataFrame:
    """Banks not yet ACTIVE: activated when an active mandate names them, else rejected."""
    backed = active_mandates(bank_contract).select("bank_id").distinct().withColumn("_backed", F.lit(True))
    df = banks.where(~F.col("status").eqNullSafe(F.lit("ACTIVE"))).select("bank_id", "status").join(backed, "bank_id", "left")
    ok = F.col("_backed").isNotNull()
    return df.select("bank_id",
                     F.when(ok, F.lit("ACTIVATED")).otherwise(F.lit("REJECTED")).alias("result"),
                     F.when(ok, F.lit("ACTIVE")).otherwise(F.col("status")).alias("new_status"))


BANK_ACTIVATE_SQL = """
SELECT b.bank_id,
       CASE WHEN EXISTS (SELECT 1 FROM bank_contract m WHERE m.bank_id = b.bank_id AND m.status = 'ACTIVE' AND m.end_date IS NULL)
            THEN 'ACTIVATED' ELSE 'REJECTED' END AS result,
       CASE WHEN EXISTS (SELECT 1 FROM bank_contract m WHERE m.bank_id = b.bank_id AND m.status = 'ACTIVE' AND m.end_date IS NULL)
            THEN 'ACTIVE' ELSE b.status END AS new_status
FROM banks b
WHERE b.status IS DISTINCT FROM 'ACTIVE'
"""


# --- links between accounts and mandates ------------------------------------

class LinkCheck(NamedTuple):
    links: DataFrame        # all links, superseded open links now ended
    ended_links: DataFrame  # the links that were ended by this run
    inactivated: DataFrame  # mandates made INACTIVE


def mandate_link_account(account_bank_contract: DataFrame, bank_contract: DataFrame) -> LinkCheck:
    """End superseded open links and inactivate mandates left with no open link.

    Among an account's open links to mandates of one customer, the newest (by
    start date, then link id) stays open and the others end the day before it
    starts.  An ACTIVE or PENDING mandate without an open link afterwards
    becomes INACTIVE.
    """
    owners = bank_contract.select("bank_contract_id", F.col("cust_id").alias("mandate_cust_id"))
    links = account_bank_contract.join(owners, "bank_contract_id", "left")
    w = Window.partitionBy("account_id", "mandate_cust_id")
    is_open = F.col("end_date").isNull()
    newest = F.max(F.when(is_open, F.struct("start_date", "account_bank_contract_id"))).over(w)
    links = links.withColumn("_newest", newest)
    superseded = (is_open & F.col("mandate_cust_id").isNotNull()
                  & (F.col("_newest.account_bank_contract_id") != F.col("account_bank_contract_id")))
    updated = links.select(
        "account_bank_contract_id", "account_id", "bank_contract_id", "start_date",
        F.when(superseded, F.date_sub(F.col("_newest.start_date"), 1)).otherwise(F.col("end_date")).alias("end_date"),
        F.when(superseded, F.lit(False)).otherwise(F.col("active_flag")).alias("active_flag"),
        superseded.alias("_superseded"))
    per_mandate = updated.groupBy("bank_contract_id").agg(
        F.count(F.lit(1)).alias("link_count"),
        F.max(F.col("end_date").isNull().cast("int")).alias("_has_open"))
    candidates = bank_contract.where(F.col("status").isin("ACTIVE", "PENDING")).select("bank_contract_id")
    inactivated = (candidates.join(per_mandate, "bank_contract_id", "left")
                   .where(F.coalesce(F.col("_has_open"), F.lit(0)) == 0)
                   .select("bank_contract_id", F.coalesce("link_count", F.lit(0)).cast("bigint").alias("link_count"),
                           F.lit("INACTIVE").alias("new_status")))
    return LinkCheck(updated.drop("_superseded"), updated.where("_superseded").drop("_superseded"), inactivated)


MANDATE_LINK_ACCOUNT_SQL = """
WITH l AS (
  SELECT l.*, m.cust_id AS mandate_cust_id FROM account_bank_contract l
  LEFT JOIN bank_contract m ON m.bank_contract_id = l.bank_contract_id
), newest AS (
  SELECT account_id, mandate_cust_id,
         arg_max(account_bank_contract_id, (start_date, account_bank_contract_id)) AS keep_id
  FROM l WHERE end_date IS NULL AND mandate_cust_id IS NOT NULL
  GROUP BY account_id, mandate_cust_id
), after AS (
  SELECT l.bank_contract_id,
         CASE WHEN l.end_date IS NULL AND n.keep_id IS NOT NULL AND n.keep_id <> l.account_bank_contract_id
              THEN 0 WHEN l.end_date IS NULL THEN 1 ELSE 0 END AS is_open
  FROM l LEFT JOIN newest n ON n.account_id = l.account_id AND n.mandate_cust_id = l.mandate_cust_id
), per AS (SELECT bank_contract_id, count(*) AS link_count, max(is_open) AS has_open FROM after GROUP BY 1)
SELECT m.bank_contract_id, CAST(coalesce(p.link_count, 0) AS BIGINT) AS link_count, 'INACTIVE' AS new_status
FROM bank_contract m LEFT JOIN per p ON p.bank_contract_id = m.bank_contract_id
WHERE m.status IN ('ACTIVE', 'PENDING') AND coalesce(p.has_open, 0) = 0
"""


# --- provider work list -----------------------------------------------------

# Provider error prefixes (text before the first colon) that mean "try again".
TRANSIENT_ERROR_PREFIXES = ("TIMEOUT", "TEMP_UNAVAILABLE")


def mandate_worklist(bank_contract: DataFrame, banks: DataFrame,
                     transient_prefixes: tuple[str, ...] = TRANSIENT_ERROR_PREFIXES) -> DataFrame:
    """Active mandates whose bank has no error or a transient one, numbered in id order."""
    prefix = F.substring_index(F.col("error"), ":", 1)
    ok_banks = banks.where(F.col("error").isNull() | prefix.isin(*transient_prefixes)).select("bank_id")
    df = active_mandates(bank_contract).select("bank_contract_id", "bank_id").join(ok_banks, "bank_id")
    return global_row_number(df, ["bank_contract_id"], "position").select("bank_contract_id", "bank_id", "position")


MANDATE_WORKLIST_SQL = """
SELECT m.bank_contract_id, m.bank_id, row_number() OVER (ORDER BY m.bank_contract_id) AS position
FROM bank_contract m JOIN banks b ON b.bank_id = m.bank_id
WHERE m.status = 'ACTIVE' AND m.end_date IS NULL AND m.bank_id IS NOT NULL
  AND (b.error IS NULL OR split_part(b.error, ':', 1) IN ('TIMEOUT', 'TEMP_UNAVAILABLE'))
"""


# --- derived mandate attributes ---------------------------------------------

def mandate_backfill(bank_contract: DataFrame, banks: DataFrame, account_bank_contract: DataFrame) -> DataFrame:
    """Status from the bank (ACTIVE bank = ACTIVE mandate) and end date = latest link end."""
    ends = account_bank_contract.groupBy("bank_contract_id").agg(F.max("end_date").alias("derived_end_date"))
    b = banks.select("bank_id", F.col("status").alias("bank_status"))
    df = bank_contract.select("bank_contract_id", "bank_id").join(b, "bank_id", "left").join(ends, "bank_contract_id", "left")
    return df.select("bank_contract_id",
                     F.when(F.col("bank_status") == "ACTIVE", F.lit("ACTIVE")).otherwise(F.lit("INACTIVE")).alias("derived_status"),
                     "derived_end_date")


MANDATE_BACKFILL_SQL = """
SELECT m.bank_contract_id,
       CASE WHEN b.status = 'ACTIVE' THEN 'ACTIVE' ELSE 'INACTIVE' END AS derived_status,
       (SELECT max(l.end_date) FROM account_bank_contract l WHERE l.bank_contract_id = m.bank_contract_id) AS derived_end_date
FROM bank_contract m LEFT JOIN banks b ON b.bank_id = m.bank_id
"""


def account_number_list(account_bank_contract: DataFrame, accounts: DataFrame) -> DataFrame:
    """The distinct account numbers covered by each mandate, sorted and joined with ', '."""
    nums = accounts.select("account_id", "account_num")
    df = account_bank_contract.select("bank_contract_id", "account_id").join(nums, "account_id", "left")
    agg = df.groupBy("bank_contract_id").agg(F.array_sort(F.collect_set("account_num")).alias("_nums"))
    return agg.select("bank_contract_id",
                      F.when(F.size("_nums") > 0, F.array_join("_nums", ", ")).alias("account_nums"))


ACCOUNT_NUMBER_LIST_SQL = """
SELECT l.bank_contract_id,
       string_agg(DISTINCT a.account_num, ', ' ORDER BY a.account_num) AS account_nums
FROM account_bank_contract l LEFT JOIN accounts a ON a.account_id = l.account_id
GROUP BY l.bank_contract_id
"""


# --- who signed a mandate ---------------------------------------------------

def _contact_emails(ord_contacts: DataFrame, ord_customers: DataFrame) -> DataFrame:
    """(email, ord_contact_id, cust_id, is_wl): one row per non-NULL e-mail of each contact."""
    owners = ord_customers.select("ord_cust_id", "cust_id")
    c = ord_contacts.select("ord_contact_id", "ord_cust_id", "contact_type", "email1", "email2").join(owners, "ord_cust_id", "left")
    emails = F.array_distinct(F.array_compact(F.array(F.lower(F.trim("email1")), F.lower(F.trim("email2")))))
    return c.select("ord_contact_id", "cust_id", (F.col("contact_type") == "WL").alias("is_wl"),
                    F.explode(emails).alias("email"))


def signatory_resolve(bank_contract: DataFrame, ord_contacts: DataFrame, ord_customers: DataFrame) -> DataFrame:
    """The contact that signed each mandate: WL contact of the customer, then any of its contacts, then anyone.

    Each rule is a pre-aggregated lookup (minimum contact id per e-mail and
    customer, or per e-mail), so a widely shared e-mail adds one row to a
    lookup rather than a row per contact to the join.
    """
    emails = _contact_emails(ord_contacts, ord_customers)
    per_cust = (emails.where(F.col("cust_id").isNotNull()).groupBy("email", "cust_id")
                .agg(F.min(F.when(F.col("is_wl"), F.col("ord_contact_id"))).alias("wl_id"),
                     F.min("ord_contact_id").alias("cust_contact_id")))
    anywhere = emails.groupBy("email").agg(F.min("ord_contact_id").alias("any_id"))
    m = bank_contract.select("bank_contract_id", "cust_id", F.lower(F.trim("signatory_email")).alias("email"))
    df = m.join(per_cust, ["email", "cust_id"], "left").join(anywhere, "email", "left")
    rule = (F.when(F.col("wl_id").isNotNull(), F.lit("WL"))
            .when(F.col("cust_contact_id").isNotNull(), F.lit("CUSTOMER"))
            .when(F.col("any_id").isNotNull(), F.lit("ANY")))
    return (df.select("bank_contract_id", F.coalesce("wl_id", "cust_contact_id", "any_id").alias("ord_contact_id"),
                      rule.alias("rule"))
            .where(F.col("ord_contact_id").isNotNull()))


SIGNATORY_RESOLVE_SQL = """
WITH e AS (
  SELECT c.ord_contact_id, oc.cust_id, c.contact_type = 'WL' AS is_wl, lower(trim(c.email1)) AS email
  FROM ord_contacts c LEFT JOIN ord_customers oc ON oc.ord_cust_id = c.ord_cust_id WHERE c.email1 IS NOT NULL
  UNION ALL
  SELECT c.ord_contact_id, oc.cust_id, c.contact_type = 'WL', lower(trim(c.email2))
  FROM ord_contacts c LEFT JOIN ord_customers oc ON oc.ord_cust_id = c.ord_cust_id WHERE c.email2 IS NOT NULL
), m AS (SELECT bank_contract_id, cust_id, lower(trim(signatory_email)) AS email FROM bank_contract),
r AS (
  SELECT m.bank_contract_id,
    (SELECT min(ord_contact_id) FROM e WHERE e.email = m.email AND e.cust_id = m.cust_id AND e.is_wl) AS wl_id,
    (SELECT min(ord_contact_id) FROM e WHERE e.email = m.email AND e.cust_id = m.cust_id) AS cust_contact_id,
    (SELECT min(ord_contact_id) FROM e WHERE e.email = m.email) AS any_id
  FROM m
)
SELECT bank_contract_id, coalesce(wl_id, cust_contact_id, any_id) AS ord_contact_id,
       CASE WHEN wl_id IS NOT NULL THEN 'WL' WHEN cust_contact_id IS NOT NULL THEN 'CUSTOMER' ELSE 'ANY' END AS rule
FROM r WHERE coalesce(wl_id, cust_contact_id, any_id) IS NOT NULL
"""


def signatory_unresolved(bank_contract: DataFrame, ord_contacts: DataFrame, ord_customers: DataFrame) -> DataFrame:
    """Mandates whose signatory e-mail matches no contact."""
    resolved = signatory_resolve(bank_contract, ord_contacts, ord_customers).select("bank_contract_id")
    return (bank_contract.join(resolved, "bank_contract_id", "left_anti")
            .select("bank_contract_id", F.lower(F.trim("signatory_email")).alias("signatory_email")))


SIGNATORY_UNRESOLVED_SQL = """
WITH e AS (
  SELECT lower(trim(email1)) AS email FROM ord_contacts WHERE email1 IS NOT NULL
  UNION SELECT lower(trim(email2)) FROM ord_contacts WHERE email2 IS NOT NULL
)
SELECT bank_contract_id, lower(trim(signatory_email)) AS signatory_email
FROM bank_contract m WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.email = lower(trim(m.signatory_email)))
"""


# --- mandate letters --------------------------------------------------------

class MandateLetters(NamedTuple):
    report: DataFrame          # one row per mandate with its account count
    customer_letters: DataFrame
    account_lines: DataFrame
    mandates: DataFrame        # the mandate snapshot with letters queued set PENDING


def mandate_letters(bank_contract: DataFrame, account_bank_contract: DataFrame,
                    template: str = "BANK_MANDATE") -> MandateLetters:
    """One letter per NEW unsigned mandate, one line per linked account, and the mandate set PENDING."""
    todo = bank_contract.where((F.col("status") == "NEW") & F.col("signed_date").isNull())
    lines = (account_bank_contract.select("bank_contract_id", "account_id").distinct()
             .join(todo.select("bank_contract_id"), "bank_contract_id", "left_semi"))
    counts = lines.groupBy("bank_contract_id").agg(F.count(F.lit(1)).alias("account_count"))
    report = (todo.select("bank_contract_id", "cust_id").join(counts, "bank_contract_id", "left")
              .select("bank_contract_id", "cust_id", F.coalesce("account_count", F.lit(0)).cast("bigint").alias("account_count"),
                      F.lit("PENDING").alias("new_status")))
    letters = todo.select("bank_contract_id", "cust_id", F.lit(template).alias("template_code"),
                          F.lit("PENDING").alias("send_status"))
    account_lines = lines.select("bank_contract_id", "account_id", F.lit("NOT_DRIVER").alias("line_type"),
                                 F.lit("PENDING").alias("send_status"))
    queued = (F.col("status") == "NEW") & F.col("signed_date").isNull()
    mandates = bank_contract.withColumn("status", F.when(queued, F.lit("PENDING")).otherwise(F.col("status")))
    return MandateLetters(report, letters, account_lines, mandates)


MANDATE_LETTERS_SQL = """
SELECT m.bank_contract_id, m.cust_id,
       CAST((SELECT count(DISTINCT l.account_id) FROM account_bank_contract l WHERE l.bank_contract_id = m.bank_contract_id) AS BIGINT) AS account_count,
       'PENDING' AS new_status
FROM bank_contract m WHERE m.status = 'NEW' AND m.signed_date IS NULL
"""
