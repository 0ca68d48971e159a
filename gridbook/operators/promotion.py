"""Promotion of ready sales orders into master customers, contacts and accounts.

Order customers that reached the retailer become master customers (or link
to an existing customer number); their contacts are merged without
duplicates; each ready order then creates, resubmits, upgrades or revives a
supply account according to the disposition table.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbook.functions.common import DEFAULT_AS_OF, as_of_date, as_of_ts, is_blank
from gridbook.operators.orders import KEY, distinct_orders, is_upgrade, with_account_key

READY_ORDER_STATUSES = ("SEND_ESCO", "SENT_ESCO")


# --- customers ----------------------------------------------------------------------

def cust_promote(ord_customers: DataFrame, ord_accounts: DataFrame) -> DataFrame:
    """Which unlinked order customers insert a new customer and which link to an existing or new one."""
    ready = (ord_accounts.where(F.col("status").isin(*READY_ORDER_STATUSES) & F.coalesce(F.col("signed_flag"), F.lit(False)))
             .select("ord_cust_id").distinct())
    eligible = (ord_customers.where(F.col("cust_id").isNull() & ~is_blank("cust_num"))
                .join(ready, "ord_cust_id", "left_semi")
                .select("ord_cust_id", F.trim("cust_num").alias("cust_num")))
    known = (ord_customers.where(F.col("cust_id").isNotNull() & F.col("cust_num").isNotNull())
             .groupBy(F.trim("cust_num").alias("cust_num")).agg(F.min("cust_id").alias("known_cust_id")))
    df = eligible.join(known, "cust_num", "left")
    founders = (df.where(F.col("known_cust_id").isNull()).groupBy("cust_num")
                .agg(F.min("ord_cust_id").alias("founder")))
    df = df.join(founders, "cust_num", "left")
    action = (F.when(F.col("known_cust_id").isNotNull(), F.lit("LINK"))
              .when(F.col("ord_cust_id") == F.col("founder"), F.lit("INSERT"))
              .otherwise(F.lit("LINK_NEW")))
    return df.select("ord_cust_id", "cust_num", action.alias("action"), F.col("known_cust_id").alias("target_cust_id"),
                     F.when(F.col("known_cust_id").isNull(), F.col("founder")).alias("target_ord_cust_id"))


CUST_PROMOTE_SQL = """
WITH e AS (
  SELECT c.ord_cust_id, trim(c.cust_num) AS cust_num FROM ord_customers c
  WHERE c.cust_id IS NULL AND c.cust_num IS NOT NULL AND trim(c.cust_num) <> ''
    AND EXISTS (SELECT 1 FROM ord_accounts o WHERE o.ord_cust_id = c.ord_cust_id
                AND o.status IN ('SEND_ESCO', 'SENT_ESCO') AND o.signed_flag)
), k AS (SELECT trim(cust_num) AS cust_num, min(cust_id) AS known FROM ord_customers
         WHERE cust_id IS NOT NULL AND cust_num IS NOT NULL GROUP BY 1),
j AS (SELECT e.*, k.known FROM e LEFT JOIN k USING (cust_num)),
f AS (SELECT cust_num, min(ord_cust_id) AS founder FROM j WHERE known IS NULL GROUP BY 1)
SELECT j.ord_cust_id, j.cust_num,
       CASE WHEN j.known IS NOT NULL THEN 'LINK' WHEN j.ord_cust_id = f.founder THEN 'INSERT' ELSE 'LINK_NEW' END AS action,
       j.known AS target_cust_id, CASE WHEN j.known IS NULL THEN f.founder END AS target_ord_cust_id
FROM j LEFT JOIN f USING (cust_num)
"""


def cust_sequence_conflicts(ord_customers: DataFrame) -> DataFrame:
    """Order customers whose legacy sequence number differs from the first promoted row of their customer."""
    promoted = ord_customers.where(F.col("cust_id").isNotNull())
    master = promoted.groupBy("cust_id").agg(F.min("ord_cust_id").alias("_master_id"),
                                              F.min_by("legacy_seq_num", "ord_cust_id").alias("master_legacy_seq_num"))
    return (promoted.join(master, "cust_id")
            .where((F.col("ord_cust_id") != F.col("_master_id")) & F.col("legacy_seq_num").isNotNull()
                   & F.col("master_legacy_seq_num").isNotNull() & (F.col("legacy_seq_num") != F.col("master_legacy_seq_num")))
            .select("ord_cust_id", "cust_id", "legacy_seq_num", "master_legacy_seq_num"))


CUST_SEQUENCE_CONFLICTS_SQL = """
WITH p AS (SELECT * FROM ord_customers WHERE cust_id IS NOT NULL),
m AS (SELECT cust_id, min(ord_cust_id) AS master_id, arg_min(legacy_seq_num, ord_cust_id) AS master_legacy_seq_num FROM p GROUP BY 1)
SELECT p.ord_cust_id, p.cust_id, p.legacy_seq_num, m.master_legacy_seq_num FROM p JOIN m USING (cust_id)
WHERE p.ord_cust_id <> m.master_id AND p.legacy_seq_num <> m.master_legacy_seq_num
"""


# --- contacts and notes ----------------------------------------------------------------

CONTACT_FIELDS = ["title", "first_name", "last_name", "phone1", "phone1_ext", "phone2", "phone2_ext", "cell_phone",
                  "email1", "email2"]


def _null_safe_equal(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return F.expr(" AND ".join(f"l.`{c}` <=> r.`{c}`" for c in cols))


class ContactMerge(NamedTuple):
    appended: DataFrame  # contacts to append to master, one per row
    stamped: DataFrame   # every unprocessed source contact, with its processed time


def contact_merge(ord_contacts: DataFrame, ord_customers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> ContactMerge:
    """Append unprocessed contacts to their customer unless an equal contact exists (NULL equals NULL).

    Equal unprocessed contacts of different order customers of one customer
    are appended once (from the order customer of the lowest contact id);
    equal contacts of one order customer are all kept.
    """
    owners = ord_customers.where(F.col("cust_id").isNotNull()).select("ord_cust_id", "cust_id")
    c = ord_contacts.join(owners, "ord_cust_id")
    new = c.where(F.col("processed_ts").isNull())
    existing = c.where(F.col("processed_ts").isNotNull()).select("cust_id", *CONTACT_FIELDS).distinct()
    cond = (F.col("l.cust_id") == F.col("r.cust_id")) & _null_safe_equal(new, existing, CONTACT_FIELDS)
    fresh = new.alias("l").join(existing.alias("r"), cond, "left_anti")
    first_owner = (fresh.groupBy("cust_id", *CONTACT_FIELDS)
                   .agg(F.min_by("ord_cust_id", "ord_contact_id").alias("_owner")))
    cond2 = (F.col("l.cust_id") == F.col("r.cust_id")) & _null_safe_equal(fresh, first_owner, CONTACT_FIELDS) \
        & (F.col("l.ord_cust_id") == F.col("r._owner"))
    appended = (fresh.alias("l").join(first_owner.alias("r"), cond2, "left_semi")
                .select("ord_contact_id", "cust_id", F.coalesce("contact_type", F.lit("OTHER")).alias("contact_type"),
                        *CONTACT_FIELDS, "personal_tax_num"))
    stamped = new.select("ord_contact_id", as_of_ts(as_of).alias("processed_ts"))
    return ContactMerge(appended, stamped)


CONTACT_MERGE_SQL = """
WITH c AS (SELECT x.*, o.cust_id FROM ord_contacts x JOIN ord_customers o ON o.ord_cust_id = x.ord_cust_id
           WHERE o.cust_id IS NOT NULL),
n AS (SELECT * FROM c WHERE processed_ts IS NULL),
fresh AS (
  SELECT * FROM n WHERE NOT EXISTS (
    SELECT 1 FROM c e WHERE e.processed_ts IS NOT NULL AND e.cust_id = n.cust_id
      AND e.title IS NOT DISTINCT FROM n.title AND e.first_name IS NOT DISTINCT FROM n.first_name
      AND e.last_name IS NOT DISTINCT FROM n.last_name AND e.phone1 IS NOT DISTINCT FROM n.phone1
      AND e.phone1_ext IS NOT DISTINCT FROM n.phone1_ext AND e.phone2 IS NOT DISTINCT FROM n.phone2
      AND e.phone2_ext IS NOT DISTINCT FROM n.phone2_ext AND e.cell_phone IS NOT DISTINCT FROM n.cell_phone
      AND e.email1 IS NOT DISTINCT FROM n.email1 AND e.email2 IS NOT DISTINCT FROM n.email2)
), g AS (
  SELECT *, first_value(ord_cust_id) OVER (
    PARTITION BY cust_id, title, first_name, last_name, phone1, phone1_ext, phone2, phone2_ext, cell_phone, email1, email2
    ORDER BY ord_contact_id) AS owner
  FROM fresh
)
SELECT ord_contact_id, cust_id, coalesce(contact_type, 'OTHER') AS contact_type FROM g WHERE ord_cust_id = owner
"""


def note_merge(order_notes: DataFrame, notes: DataFrame, id_map: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> ContactMerge:
    """Append unprocessed order notes to their promoted owner unless the same (owner, text, date) exists.

    ``order_notes`` has note_id, owner_kind (CUSTOMER or ACCOUNT), ord_owner_id,
    note_type, note, note_date and processed_ts; ``id_map`` maps (owner_kind,
    ord_owner_id) to the promoted owner_id; ``notes`` holds existing notes
    (owner_kind, owner_id, note, note_date).  The comparison is NULL-safe.
    """
    new = order_notes.where(F.col("processed_ts").isNull()).join(id_map, ["owner_kind", "ord_owner_id"])
    existing = notes.select("owner_kind", "owner_id", "note", "note_date").distinct()
    cond = ((F.col("l.owner_kind") == F.col("r.owner_kind")) & (F.col("l.owner_id") == F.col("r.owner_id"))
            & F.col("l.note").eqNullSafe(F.col("r.note")) & F.col("l.note_date").eqNullSafe(F.col("r.note_date")))
    appended = (new.alias("l").join(existing.alias("r"), cond, "left_anti")
                .dropDuplicates(["owner_kind", "owner_id", "note", "note_date"])
                .select("note_id", "owner_kind", "owner_id", "note_type", "note", "note_date"))
    stamped = order_notes.where(F.col("processed_ts").isNull()).select("note_id", as_of_ts(as_of).alias("processed_ts"))
    return ContactMerge(appended, stamped)


# --- accounts ---------------------------------------------------------------------------

def _accounts_by_key(accounts: DataFrame) -> DataFrame:
    return with_account_key(accounts).select(*KEY, F.col("account_id").alias("key_account_id"))


class AccountCreate(NamedTuple):
    report: DataFrame    # one row per created account with its source order
    accounts: DataFrame  # the new account rows (ids continue from the current maximum)


def account_create(ord_accounts: DataFrame, accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> AccountCreate:
    """A new account for each ready order whose account key matches no account (one per key)."""
    o = with_account_key(distinct_orders(ord_accounts).where(
        (F.col("status") == "SEND_ESCO") & F.col("account_id").isNull() & ~is_upgrade()))
    o = o.where(F.col("utility_code").isNotNull() & F.col("esco_code").isNotNull() & F.col("commodity").isNotNull()
                & F.col("account_num").isNotNull())
    o = o.join(_accounts_by_key(accounts), KEY, "left_anti")
    first = o.groupBy(*KEY).agg(F.min_by(F.struct("ord_account_id", "hold_type", "ord_cust_id", "facility", "verif_ts",
                                                  "signup_date", "meter_num", "csr_id"), "ord_account_id").alias("o"))
    status = F.when(F.col("o.hold_type").isNotNull(), F.lit("HOLD")).otherwise(F.lit("SENT_ESCO"))
    report = first.select(F.col("o.ord_account_id").alias("ord_account_id"), "utility_code", "esco_code", "commodity",
                          F.col("account_num_key").alias("account_num"), status.alias("new_status"))
    base = accounts.agg(F.coalesce(F.max("account_id"), F.lit(0)).alias("_base"))
    new_rows = first.crossJoin(F.broadcast(base)).select(
        (F.col("_base") + F.col("o.ord_account_id")).alias("account_id"),
        F.col("o.ord_account_id").alias("ord_account_id"), "utility_code", "esco_code", "commodity",
        F.col("account_num_key").alias("account_num"),
        F.concat((F.col("_base") + F.col("o.ord_account_id")).cast("string"), F.lit("00000")).alias("esco_account_num"),
        F.col("o.facility").alias("facility"), status.alias("status"), F.to_date("o.verif_ts").alias("verif_date"),
        F.col("o.meter_num").alias("meter_num"), as_of_ts(as_of).alias("updated_ts"))
    return AccountCreate(report, new_rows)


ACCOUNT_CREATE_SQL = """
WITH o AS (
  SELECT DISTINCT ord_account_id, utility_code, esco_code, commodity, rtrim(account_num) AS k, hold_type
  FROM ord_accounts
  WHERE status = 'SEND_ESCO' AND account_id IS NULL AND sale_type IS DISTINCT FROM 'GREEN_UPGRADE'
    AND utility_code IS NOT NULL AND esco_code IS NOT NULL AND commodity IS NOT NULL AND account_num IS NOT NULL
), n AS (
  SELECT * FROM o WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.utility_code = o.utility_code
    AND a.esco_code = o.esco_code AND a.commodity = o.commodity AND rtrim(a.account_num) = o.k)
), f AS (SELECT *, row_number() OVER (PARTITION BY utility_code, esco_code, commodity, k ORDER BY ord_account_id) AS rn FROM n)
SELECT ord_account_id, utility_code, esco_code, commodity, k AS account_num,
       CASE WHEN hold_type IS NOT NULL THEN 'HOLD' ELSE 'SENT_ESCO' END AS new_status
FROM f WHERE rn = 1
"""


def _match_account(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders with the account they refer to: by account id when it exists, else by account key."""
    by_id = accounts.select(F.col("account_id").alias("id_account_id"))
    o = (with_account_key(orders).join(by_id, F.col("account_id") == F.col("id_account_id"), "left")
         .join(_accounts_by_key(accounts), KEY, "left"))
    return o.withColumn("match_account_id", F.coalesce("id_account_id", "key_account_id"))


def account_resubmit(ord_accounts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrolment-rejected accounts that receive a new ready order go back to the utility (newest order wins)."""
    o = distinct_orders(ord_accounts).where((F.col("status") == "SEND_ESCO") & ~is_upgrade())
    m = _match_account(o, accounts)
    rejected = accounts.where(F.col("status") == "ENROLL_REJECTED").select(F.col("account_id").alias("match_account_id"))
    pairs = m.join(rejected, "match_account_id")
    best = pairs.groupBy("match_account_id").agg(
        F.max_by(F.struct("ord_account_id", "verif_ts", "signup_date", "csr_id"), "ord_account_id").alias("o"))
    return best.select(F.col("match_account_id").alias("account_id"), F.col("o.ord_account_id").alias("ord_account_id"),
                       F.lit("RESENT_ESCO").alias("new_status"), F.to_date("o.verif_ts").alias("verif_date"),
                       F.col("o.signup_date").alias("signup_date"), F.col("o.csr_id").alias("csr_id"))


ACCOUNT_RESUBMIT_SQL = """
WITH o AS (SELECT DISTINCT * FROM ord_accounts WHERE status = 'SEND_ESCO' AND sale_type IS DISTINCT FROM 'GREEN_UPGRADE'),
m AS (
  SELECT o.*, coalesce(ai.account_id, ak.account_id) AS match_id FROM o
  LEFT JOIN accounts ai ON ai.account_id = o.account_id
  LEFT JOIN accounts ak ON ak.utility_code = o.utility_code AND ak.esco_code = o.esco_code AND ak.commodity = o.commodity
    AND rtrim(ak.account_num) = rtrim(o.account_num)
), p AS (
  SELECT m.*, row_number() OVER (PARTITION BY match_id ORDER BY ord_account_id DESC) AS rn
  FROM m JOIN accounts a ON a.account_id = m.match_id WHERE a.status = 'ENROLL_REJECTED'
)
SELECT match_id AS account_id, ord_account_id, 'RESENT_ESCO' AS new_status, CAST(verif_ts AS DATE) AS verif_date,
       signup_date, csr_id
FROM p WHERE rn = 1
"""


# --- disposition --------------------------------------------------------------------------

LIVE_STATUSES = ("ACTIVE", "ENROLL_SENT", "SENT_ESCO", "RESENT_ESCO")
CANCELLED_STATUSES = ("CANCELLED", "CANCELLED_NO_INVOICE", "CANCEL_REJECTED", "CANCELLED_ENROLL_REJECTED_NOT_FIRST_IN")


class PartyTables(NamedTuple):
    """Tables that tell who buys, signs and pays for an order."""

    ord_customers: DataFrame
    ord_contacts: DataFrame
    contracts: DataFrame
    bank_contract: DataFrame


def account_candidates(ord_accounts: DataFrame, accounts: DataFrame, parties: PartyTables | None = None) -> DataFrame:
    """Ready orders enriched with the existing account, customer, signatory contact and mandate before disposition.

    The existing account is found by account id, else by account key.  The
    customer is the account's, else the one the order customer was promoted to.
    The signatory is the contact that the order's supply contract names, else the
    order customer's newest addressee (WL) contact; the mandate is the customer's
    lowest active or pending mandate on the same bank account.  Without
    ``parties`` those columns are NULL and not checked (``checked`` is false).
    """
    o = distinct_orders(ord_accounts).where(F.col("status") == "SEND_ESCO")
    m = _match_account(o, accounts)
    acct = accounts.select(F.col("account_id").alias("match_account_id"), F.col("status").alias("account_status"),
                           "green_rate_code", "cancel_date", F.col("cust_id").alias("account_cust_id"))
    m = m.join(acct, "match_account_id", "left")
    if parties:
        buyers = parties.ord_customers.select("ord_cust_id", F.col("cust_id").alias("_buyer"))
        addressees = (parties.ord_contacts.where(F.col("contact_type") == "WL").groupBy("ord_cust_id")
                      .agg(F.max("ord_contact_id").alias("_addressee")))
        signers = parties.contracts.select("contract_id", F.col("signatory_ord_contact_id").alias("_signer"))
        mandates = (parties.bank_contract.where(F.col("status").isin("ACTIVE", "PENDING"))
                    .groupBy("cust_id", "bank_account").agg(F.min("bank_contract_id").alias("bank_contract_id")))
        m = (m.join(buyers, "ord_cust_id", "left").join(addressees, "ord_cust_id", "left").join(signers, "contract_id", "left")
             .withColumn("cust_id", F.coalesce("account_cust_id", "_buyer"))
             .withColumn("signatory_ord_contact_id", F.coalesce("_signer", "_addressee"))
             .join(mandates, ["cust_id", "bank_account"], "left"))
    else:
        m = m.withColumn("cust_id", F.col("account_cust_id")).withColumns(
            {c: F.lit(None).cast("bigint") for c in ("signatory_ord_contact_id", "bank_contract_id")})
    # An upgrade may be sold together with the order that creates its account.
    complete = F.lit(parties is None) | (F.col("cust_id").isNotNull() & F.col("signatory_ord_contact_id").isNotNull())
    plain = F.coalesce(F.col("sale_type") != "GREEN_UPGRADE", F.lit(True))
    creating = m.where(F.col("match_account_id").isNull() & plain & complete).select(*KEY).distinct().withColumn("_creating", F.lit(True))
    m = m.join(creating, KEY, "left").withColumn("created_in_run", F.col("_creating").isNotNull())
    tax = F.coalesce("tax_rate", F.lit(0).cast("decimal(18,6)"))
    return m.select("ord_account_id", "ord_cust_id", "cust_id", "match_account_id", "account_status", "green_rate_code", "cancel_date",
                    "sale_type", "hold_type", "signup_date", F.to_date("verif_ts").alias("verif_date"), "csr_id",
                    "contract_id", "same_call_green_upgrade_flag", "tax_district", tax.alias("tax_rate"),
                    "signatory_ord_contact_id", "bank_contract_id", "bank_type", "bank_account", "bank_account_name", "utility_code",
                    "esco_code", "commodity", "facility", "meter_num", "account_num_key", F.lit(parties is not None).alias("checked"), "created_in_run")


def account_disposition(candidates: DataFrame) -> DataFrame:
    """Classify each ready order as create, resubmit, upgrade, retain, winback, resell, duplicate or review.

    First match wins: unknown customer or signatory -> review; no account ->
    create (for an upgrade: upgrade if another order creates the account, else review); ENROLL_REJECTED -> resubmit (review for
    an upgrade); live and upgrade -> upgrade (review when already green);
    ACTIVE and retention -> retain; other live -> duplicate; cancelled and
    upgrade -> review; cancelled with a cancel date on or after signup ->
    review; cancelled winback -> winback; cancelled retention -> retain;
    other cancelled -> resell; any other status -> review.
    """
    st = F.col("account_status")
    sale = F.coalesce(F.col("sale_type"), F.lit(""))
    upgrade = sale == "GREEN_UPGRADE"
    live = F.coalesce(st.isin(*LIVE_STATUSES), F.lit(False))
    cancelled = F.coalesce(st.isin(*CANCELLED_STATUSES), F.lit(False))
    errors = F.array_compact(F.array(
        F.when(F.col("checked") & F.col("cust_id").isNull(), F.lit("NO_CUSTOMER")),
        F.when(F.col("checked") & F.col("signatory_ord_contact_id").isNull(), F.lit("NO_SIGNATORY"))))
    outcome = (F.when(F.size(errors) > 0, F.lit("REVIEW"))
               .when(F.col("match_account_id").isNull(), F.when(~upgrade, F.lit("CREATE")).when(F.col("created_in_run"), F.lit("UPGRADE")).otherwise(F.lit("REVIEW")))
               .when(st == "ENROLL_REJECTED", F.when(upgrade, F.lit("REVIEW")).otherwise(F.lit("RESUBMIT")))
               .when(live & upgrade, F.when(F.col("green_rate_code").isNotNull(), F.lit("REVIEW")).otherwise(F.lit("UPGRADE")))
               .when((st == "ACTIVE") & (sale == "RETENTION"), F.lit("RETAIN"))
               .when(live, F.lit("DUPLICATE"))
               .when(cancelled & upgrade, F.lit("REVIEW"))
               .when(cancelled & F.col("cancel_date").isNotNull() & (F.col("signup_date") <= F.col("cancel_date")), F.lit("REVIEW"))
               .when(cancelled & (sale == "WINBACK"), F.lit("WINBACK"))
               .when(cancelled & (sale == "RETENTION"), F.lit("RETAIN"))
               .when(cancelled, F.lit("RESELL"))
               .otherwise(F.lit("REVIEW")))
    new_account_status = (F.when(outcome == "RESUBMIT", F.lit("RESENT_ESCO"))
                          .when((outcome == "WINBACK") & F.col("hold_type").isNotNull(), F.lit("HOLD"))
                          .when(outcome == "WINBACK", F.lit("REINSTATEMENT_ESCO"))
                          .when((outcome == "RETAIN") & cancelled, F.lit("REINSTATEMENT_PENDING"))
                          .when((outcome == "RESELL") & F.col("hold_type").isNotNull(), F.lit("HOLD"))
                          .when(outcome == "RESELL", F.lit("SENT_ESCO")))
    order_status = (F.when(outcome == "DUPLICATE", F.lit("DUPLICATE_NEW"))
                    .when(outcome == "REVIEW", F.lit("REVIEW_NEW")).otherwise(F.lit("SENT_ESCO")))
    return candidates.select("ord_account_id", "match_account_id", outcome.alias("outcome"),
                             new_account_status.alias("new_account_status"), order_status.alias("new_order_status"),
                             errors.alias("errors"), "verif_date", "signup_date", "csr_id", "contract_id", "commodity",
                             "green_rate_code")


# Green rate given to an upgraded account, per commodity (the rate table is not part of the snapshot).
def default_green_rate(commodity: Column) -> Column:
    return F.concat(F.lit("GREEN_"), commodity)


def account_green_upgrade(ord_accounts: DataFrame, accounts: DataFrame, parties: PartyTables | None = None) -> DataFrame:
    """Live accounts sold a green upgrade get the green rate and a rate-change flag.

    Upgrades already on a green rate go to review (ALREADY_GREEN).  An upgrade
    whose account key matches no account yet may match an account that a
    plain order of the same run creates; it upgrades that new account.
    """
    cand = account_candidates(ord_accounts, accounts, parties)
    sold = account_disposition(cand).where(F.col("outcome") == "UPGRADE")
    upgrades = sold.where(F.col("match_account_id").isNotNull()).select(
        F.col("match_account_id").alias("account_id"), "ord_account_id", F.lit(False).alias("new_account"))
    # second phase: upgrades with no account, matched to accounts created by this run
    orphan = cand.join(sold.where(F.col("match_account_id").isNull()).select("ord_account_id"), "ord_account_id", "left_semi")
    created = account_create(ord_accounts, accounts).accounts.select(
        "utility_code", "esco_code", "commodity", F.col("account_num").alias("account_num_key"),
        F.col("account_id").alias("new_account_id"))
    second = orphan.join(created, KEY).select(F.col("new_account_id").alias("account_id"), "ord_account_id",
                                              F.lit(True).alias("new_account"))
    both = upgrades.unionByName(second)
    best = both.groupBy("account_id").agg(F.max_by(F.struct("ord_account_id", "new_account"), "ord_account_id").alias("o"))
    comm = accounts.select("account_id", "commodity")
    cc = created.select(F.col("new_account_id").alias("account_id"), F.col("commodity").alias("_c"))
    return (best.join(comm, "account_id", "left").join(cc, "account_id", "left")
            .select("account_id", F.col("o.ord_account_id").alias("ord_account_id"),
                    default_green_rate(F.coalesce("commodity", "_c")).alias("green_rate_code"),
                    F.lit(True).alias("need_rate_change_flag"), F.col("o.new_account").alias("new_account")))


def account_reactivate(ord_accounts: DataFrame, accounts: DataFrame, parties: PartyTables | None = None) -> DataFrame:
    """Retain, win back or resell accounts from ready orders by the disposition table (newest order per account).

    Retention of an ACTIVE account keeps its status; a cancelled account is
    reinstated (retention), re-enrolled as a winback (REINSTATEMENT_ESCO) or
    resold (SENT_ESCO), or put on HOLD when the order is held.  The account
    takes the order's verification and signup dates, and a cancelled account
    takes the order's contract; winbacks and resales also take its rep.
    """
    disp = account_disposition(account_candidates(ord_accounts, accounts, parties))
    r = disp.where(F.col("outcome").isin("RETAIN", "WINBACK", "RESELL"))
    best = r.groupBy("match_account_id").agg(F.max_by(F.struct(*[c for c in r.columns if c != "match_account_id"]),
                                                     "ord_account_id").alias("o"))
    st = accounts.select(F.col("account_id").alias("match_account_id"), F.col("status").alias("_old"))
    o = F.col("o")
    return (best.join(st, "match_account_id").select(
        F.col("match_account_id").alias("account_id"), o["ord_account_id"].alias("ord_account_id"),
        o["outcome"].alias("outcome"), F.coalesce(o["new_account_status"], F.col("_old")).alias("new_status"),
        o["verif_date"].alias("verif_date"), o["signup_date"].alias("signup_date"),
        F.when(o["outcome"].isin("WINBACK", "RESELL"), o["csr_id"]).alias("csr_id"),
        F.when(F.col("_old") != "ACTIVE", o["contract_id"]).alias("contract_id")))


class AccountPromotion(NamedTuple):
    orders: DataFrame    # one row per ready order: outcome, account, next statuses
    accounts: DataFrame  # account snapshot after the run
    links: DataFrame     # new mandate links of created accounts
    mandates: DataFrame  # mandates to request: one for each customer and bank account that has none


def account_promotion_run(ord_accounts: DataFrame, accounts: DataFrame, parties: PartyTables,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> AccountPromotion:
    """Disposition of every ready order, then create, resubmit, upgrade or revive its account.

    The newest order of an account decides its status and verification date.  A revived account takes
    the order's green rate, so a plain sale ends an old one; an upgrade adds one and asks for a rate change.
    """
    cand = account_candidates(ord_accounts, accounts, parties)
    disp = account_disposition(cand)
    creates = cand.join(disp.where(F.col("outcome") == "CREATE").select("ord_account_id"), "ord_account_id", "left_semi")
    first = creates.groupBy(*KEY).agg(F.min("ord_account_id").alias("_first"))
    base = accounts.agg(F.coalesce(F.max("account_id"), F.lit(0)).alias("_base"))
    # Upgrades of accounts that this run creates.
    added = (disp.where((F.col("outcome") == "UPGRADE") & F.col("match_account_id").isNull()).select("ord_account_id")
             .join(cand.select("ord_account_id", *KEY), "ord_account_id").join(first, KEY).crossJoin(F.broadcast(base))
             .select("ord_account_id", (F.col("_base") + F.col("_first")).alias("_upgraded_account")))
    green = added.select(F.col("_upgraded_account").alias("new_account_id")).distinct().withColumn("_green", F.lit(True))
    new = (creates.join(first, KEY).crossJoin(F.broadcast(base))
           .withColumn("new_account_id", F.when(F.col("ord_account_id") == F.col("_first"),
                                                F.col("_base") + F.col("ord_account_id")))
           .withColumn("created_for", F.col("_base") + F.col("_first")).join(green, "new_account_id", "left"))
    new_accounts = new.where(F.col("new_account_id").isNotNull()).select(
        F.col("new_account_id").alias("account_id"), "utility_code", "esco_code", "commodity",
        F.col("account_num_key").alias("account_num"),
        F.concat(F.col("new_account_id").cast("string"), F.lit("00000")).alias("esco_account_num"),
        F.when(F.col("hold_type").isNotNull(), F.lit("HOLD")).otherwise(F.lit("SENT_ESCO")).alias("status"),
        "verif_date", as_of_ts(as_of).alias("updated_ts"), "cust_id", "facility", "meter_num",
        F.when((F.col("sale_type") == "GREEN_NEW") | F.col("_green"), default_green_rate(F.col("commodity"))).alias("green_rate_code"),
        F.coalesce("_green", F.lit(False)).alias("need_rate_change_flag"), F.lit(False).alias("force_history_flag"), "bank_contract_id", "ord_account_id")
    outcome = disp.join(new.select("ord_account_id", "new_account_id", "created_for"), "ord_account_id", "left")
    status = (F.when((F.col("outcome") == "CREATE") & F.col("new_account_id").isNull(), F.lit("DUPLICATE_NEW"))
              .otherwise(F.col("new_order_status")))
    created_status = F.when(F.col("new_account_id").isNotNull(),
                            F.when(F.col("_hold").isNotNull(), F.lit("HOLD")).otherwise(F.lit("SENT_ESCO")))
    holds = creates.select("ord_account_id", F.col("hold_type").alias("_hold"))
    orders = outcome.join(holds, "ord_account_id", "left").join(added, "ord_account_id", "left").select(
        "ord_account_id", "outcome", F.coalesce("match_account_id", "created_for", "_upgraded_account").alias("account_id"),
        F.coalesce(created_status, F.col("new_account_status")).alias("new_account_status"),
        status.alias("new_order_status"), "errors")
    upgrade = F.col("outcome") == "UPGRADE"
    changes = (disp.where(F.col("outcome").isin("RESUBMIT", "UPGRADE", "RETAIN", "WINBACK", "RESELL"))
               .groupBy(F.col("match_account_id").alias("account_id"))
               .agg(F.max_by(F.struct("new_account_status", "verif_date", "outcome"), F.when(~upgrade, F.col("ord_account_id"))).alias("_new"),
                    F.max(upgrade).alias("_upgraded")))
    upgraded = F.coalesce("_upgraded", F.lit(False))
    revived = F.col("_new.new_account_status").isNotNull() & (F.col("_new.outcome") != "RESUBMIT")
    updated = accounts.join(changes, "account_id", "left").withColumns({
        "green_rate_code": F.when(upgraded, default_green_rate(F.col("commodity"))).when(revived, F.lit(None)).otherwise(F.col("green_rate_code")),
        "need_rate_change_flag": upgraded | F.col("need_rate_change_flag"),
        "status": F.coalesce("_new.new_account_status", "status"),
        "verif_date": F.coalesce("_new.verif_date", "verif_date"),
        "updated_ts": F.when(F.col("_upgraded").isNotNull(), as_of_ts(as_of)).otherwise(F.col("updated_ts")),
    }).select(*accounts.columns)
    snapshot = updated.unionByName(new_accounts.drop("bank_contract_id", "ord_account_id"), allowMissingColumns=True)
    links = new_accounts.where(F.col("bank_contract_id").isNotNull()).select(
        "account_id", "bank_contract_id", F.to_date(as_of_ts(as_of)).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"), F.lit(True).alias("active_flag"))
    served = disp.where(F.col("outcome").isin("CREATE", "RESUBMIT", "RETAIN", "WINBACK", "RESELL")).select("ord_account_id")
    wanted = ["ord_account_id", "signatory_ord_contact_id", "bank_type", "bank_account_name", "contract_id"]
    mandates = (cand.where(F.col("bank_contract_id").isNull() & F.col("bank_type").isNotNull() & ~is_blank("bank_account"))
                .join(served, "ord_account_id", "left_semi")
                .groupBy("cust_id", "bank_account").agg(F.min_by(F.struct(*wanted), "ord_account_id").alias("o"))
                .select("cust_id", "bank_account", "o.*"))
    return AccountPromotion(orders, snapshot, links, mandates)


class CustomerPromotion(NamedTuple):
    report: DataFrame         # one row per eligible order customer with its action, customer id and contacts added
    new_customers: DataFrame  # customers to insert
    ord_customers: DataFrame  # order customers with their customer id filled
    contacts: ContactMerge


def customer_promotion_run(ord_customers: DataFrame, ord_contacts: DataFrame, ord_accounts: DataFrame,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> CustomerPromotion:
    """Promote ready order customers, link the rest to existing or new customers, then merge their contacts.

    New customer ids continue from the current maximum, offset by the
    founding order customer's id, so they are unique and reproducible.
    """
    decisions = cust_promote(ord_customers, ord_accounts)
    base = ord_customers.agg(F.coalesce(F.max("cust_id"), F.lit(0)).alias("_base"))
    assigned = decisions.crossJoin(F.broadcast(base)).withColumn(
        "new_cust_id", F.coalesce("target_cust_id", F.col("_base") + F.col("target_ord_cust_id"))).drop("_base")
    new_customers = (assigned.where(F.col("action") == "INSERT").join(ord_customers.drop("cust_num"), "ord_cust_id")
                     .select(F.col("new_cust_id").alias("cust_id"), "cust_num", "cust_name", "address", "city", "zip",
                             "esco_code", "language_code", "birth_date", "personal_tax_num", "business_tax_num",
                             "legacy_seq_num"))
    ids = assigned.select("ord_cust_id", F.col("new_cust_id").alias("_new"))
    linked = (ord_customers.join(ids, "ord_cust_id", "left")
              .withColumn("cust_id", F.coalesce("cust_id", "_new")).drop("_new"))
    merged = contact_merge(ord_contacts, linked, as_of)
    added = merged.appended.groupBy("cust_id").agg(F.count(F.lit(1)).alias("contacts_added"))
    report = (assigned.join(added.withColumnRenamed("cust_id", "new_cust_id"), "new_cust_id", "left")
              .select("ord_cust_id", "cust_num", "action", F.col("new_cust_id").alias("cust_id"),
                      F.coalesce("contacts_added", F.lit(0)).cast("bigint").alias("customer_contacts_added")))
    return CustomerPromotion(report, new_customers, linked, merged)
