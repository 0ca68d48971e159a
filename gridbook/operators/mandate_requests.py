"""Requests that create and change banks and mandates.

Each operator takes a table of requests (one row per call of the original
procedure), validates every row into an error array, decides once which rows
are accepted, and derives every output from that decision: results per
request, rows to append, and status changes.  Rows of one batch that compete
for the same target are settled "first request id wins" with partial
aggregates, and new keys continue the table's maximum in request order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridbook.functions.common import DEFAULT_AS_OF, MONEY, as_of_date, as_of_ts, blank_to_null, error_list, is_blank
from gridbook.functions.ids import new_ids
from gridbook.operators.mandates import active_mandates, mandate_letters, mandate_link_account
from gridbook.session import materialize

BANK_TYPES = ("SEPA_DD", "CARD")
# Amount of the withdrawal that validates a newly authorised bank.
VALIDATION_AMOUNT = "0.01"


def _ensure(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the optional request columns a caller left out, as NULL."""
    for name, kind in columns.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(kind))
    return df


def _max_key(df: DataFrame, key: str, alias: str) -> DataFrame:
    """One-row frame with the table's largest key (0 when empty), for new keys after it."""
    return F.broadcast(df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias(alias)))


# --- registering bank accounts ---------------------------------------------------------

BANK_REQUEST_COLUMNS = {"request_id": "bigint", "cust_id": "bigint", "csr_id": "bigint", "bank_type": "string",
                        "bank_account": "string", "bank_account_name": "string", "bank_contract_id": "bigint",
                        "document_key": "string", "bank_reg_key": "string"}


class BankRegistration(NamedTuple):
    results: DataFrame    # request_id, bank_id, outcome (REUSED, CREATED, REJECTED), errors
    new_banks: DataFrame  # bank rows to append, status NEW


def bank_register(requests: DataFrame, banks: DataFrame, blocked_accounts: Sequence[str],
                  known_customers: DataFrame | None = None,
                  known_reps: DataFrame | None = None, mandates: DataFrame | None = None,
                  as_of: dt.datetime = DEFAULT_AS_OF) -> BankRegistration:
    """Register bank accounts of customers or reps.

    A request needs a known type, exactly one known owner (customer or rep),
    an account number and a holder name; a named mandate must exist; a
    customer may not register one of ``blocked_accounts`` (the retailer's own).  An owner's
    existing bank with the same number is reused (lowest bank id); otherwise
    the first request per (owner, number) creates a NEW bank and the
    batch's other requests for it reuse that one.  Known owners default to
    the owners the bank table already holds.
    """
    req = _ensure(requests, BANK_REQUEST_COLUMNS)
    custs = (known_customers if known_customers is not None else banks.where(F.col("cust_id").isNotNull()))
    custs = custs.select("cust_id").distinct().withColumn("_known_cust", F.lit(True))
    reps = (known_reps if known_reps is not None else banks.where(F.col("csr_id").isNotNull()))
    reps = reps.select("csr_id").distinct().withColumn("_known_rep", F.lit(True))
    df = req.join(custs, "cust_id", "left").join(reps, "csr_id", "left")
    if mandates is not None:
        df = df.join(mandates.select("bank_contract_id", F.lit(True).alias("_known_mandate")), "bank_contract_id", "left")
    else:
        df = df.withColumn("_known_mandate", F.lit(True))
    cust, rep = F.col("cust_id").isNotNull(), F.col("csr_id").isNotNull()
    owner_ok = (cust & ~rep & F.col("_known_cust").isNotNull()) | (rep & ~cust & F.col("_known_rep").isNotNull())
    errors = error_list(
        (F.col("bank_type").isNull() | ~F.col("bank_type").isin(*BANK_TYPES), "UNKNOWN_BANK_TYPE"),
        (F.col("bank_contract_id").isNotNull() & F.col("_known_mandate").isNull(), "UNKNOWN_MANDATE"),
        (~owner_ok, "OWNER_NOT_CUSTOMER_XOR_REP"),
        (is_blank("bank_account"), "NO_BANK_ACCOUNT"),
        (cust & F.col("bank_account").isin(*blocked_accounts), "ACCOUNT_BLOCKED_FOR_CUSTOMERS"),
        (is_blank("bank_account_name"), "NO_ACCOUNT_NAME"),
    )
    df = (df.withColumn("errors", errors)
          .withColumn("owner_kind", F.when(cust, F.lit("CUST")).otherwise(F.lit("CSR")))
          .withColumn("owner_id", F.coalesce("cust_id", "csr_id")))
    existing = (banks.where(F.col("bank_account").isNotNull())
                .select(F.when(F.col("cust_id").isNotNull(), F.lit("CUST")).otherwise(F.lit("CSR")).alias("owner_kind"),
                        F.coalesce("cust_id", "csr_id").alias("owner_id"), "bank_account", "bank_id")
                .where(F.col("owner_id").isNotNull())
                .groupBy("owner_kind", "owner_id", "bank_account").agg(F.min("bank_id").alias("_existing")))
    key = ["owner_kind", "owner_id", "bank_account"]
    df = df.join(existing, key, "left")
    ok = F.size("errors") == 0
    fresh = df.where(ok & F.col("_existing").isNull())
    creators = fresh.groupBy(*key).agg(F.min("request_id").alias("request_id"))
    creators = new_ids(creators.crossJoin(_max_key(banks, "bank_id", "_base")), ["request_id"], F.col("_base"), "_new_bank")
    df = df.join(creators.select(*key, "_new_bank"), key, "left")
    results = df.select(
        "request_id",
        F.when(ok, F.coalesce("_existing", "_new_bank")).alias("bank_id"),
        F.when(~ok, F.lit("REJECTED")).when(F.col("_existing").isNotNull(), F.lit("REUSED")).otherwise(F.lit("CREATED"))
        .alias("outcome"),
        "errors")
    new_rows = (df.where(ok & F.col("_existing").isNull()).join(creators.select("request_id", "_new_bank"),
                                                                  ["request_id", "_new_bank"], "left_semi"))
    new_banks = new_rows.select(
        F.col("_new_bank").alias("bank_id"), "cust_id", "csr_id", "bank_type", F.lit("NEW").alias("status"),
        "bank_account", "bank_account_name", "bank_reg_key", F.lit(None).cast("string").alias("bank_account_key"),
        F.lit(None).cast("string").alias("bank_authorization_key"), blank_to_null("document_key").alias("document_key"),
        F.lit(False).alias("validated_flag"), F.lit(None).cast("string").alias("error"), as_of_ts(as_of).alias("status_ts"))
    return BankRegistration(results, new_banks)


# --- creating mandates -------------------------------------------------------------------

MANDATE_REQUEST_COLUMNS = {"request_id": "bigint", "cust_id": "bigint", "bank_type": "string", "bank_account": "string",
                           "bank_account_name": "string", "signatory_contact_id": "bigint", "signatory_email": "string",
                           "signatory_name": "string", "signatory_personal_tax_num": "string",
                           "document_key": "string", "signed_date": "date"}


class MandateCreate(NamedTuple):
    results: DataFrame        # request_id, bank_contract_id, bank_id, outcome (REUSED, CREATED, REJECTED), errors
    new_mandates: DataFrame   # mandate rows to append
    new_banks: DataFrame      # banks registered for new mandates
    bank_changes: DataFrame   # existing banks refreshed by a new mandate: bank_id, new_status, document_key


def mandate_create(requests: DataFrame, contacts: DataFrame, bank_contract: DataFrame, banks: DataFrame,
                   known_customers: DataFrame, blocked_accounts: Sequence[str], contracts: DataFrame | None = None,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> MandateCreate:
    """Create or reuse direct-debit mandates.

    ``contacts`` has contact_id, first_name, last_name and personal_tax_num;
    the signatory's name and tax number default from the named contact.  A
    request needs a known type, customer and contact, an e-mail, a name, a
    tax number, an account number and holder name, and an account that is
    not one of the retailer's own (``blocked_accounts``).  An active mandate with the request's
    document key is reused.  Otherwise a mandate is created: NEW, or ACTIVE
    and signed when a supply contract (``contracts``: document_key,
    contract_id, signed_date) already carries the key and there is a signing date; the start is the
    signing date, else the run day.  Its bank is the customer's existing
    bank with that number, which the new document key refreshes, or a bank
    registered for it.
    """
    req = _ensure(requests, MANDATE_REQUEST_COLUMNS)
    c = contacts.select(F.col("contact_id").alias("signatory_contact_id"), F.lit(True).alias("_known_contact"),
                        F.concat_ws(" ", "first_name", "last_name").alias("_contact_name"),
                        F.col("personal_tax_num").alias("_contact_tax"))
    custs = known_customers.select("cust_id").distinct().withColumn("_known_cust", F.lit(True))
    df = (req.join(c, "signatory_contact_id", "left").join(custs, "cust_id", "left")
          .withColumn("signatory_name", F.coalesce(blank_to_null("signatory_name"), "_contact_name"))
          .withColumn("signatory_personal_tax_num", F.coalesce(blank_to_null("signatory_personal_tax_num"), "_contact_tax")))
    contact_ok = F.col("_known_contact").isNotNull()
    errors = error_list(
        (F.col("bank_type").isNull() | ~F.col("bank_type").isin(*BANK_TYPES), "UNKNOWN_BANK_TYPE"),
        (F.col("_known_cust").isNull(), "UNKNOWN_CUSTOMER"),
        (is_blank("signatory_email"), "NO_SIGNATORY_EMAIL"),
        (~contact_ok, "UNKNOWN_CONTACT"),
        (contact_ok & is_blank("signatory_name"), "NO_SIGNATORY_NAME"),
        (contact_ok & is_blank("signatory_personal_tax_num"), "NO_SIGNATORY_TAX_NUM"),
        (is_blank("bank_account"), "NO_BANK_ACCOUNT"),
        (is_blank("bank_account_name"), "NO_ACCOUNT_NAME"),
        (F.col("bank_account").isin(*blocked_accounts), "ACCOUNT_BLOCKED_FOR_CUSTOMERS"),
    )
    df = df.withColumn("errors", errors).withColumn("document_key", blank_to_null("document_key"))
    reusable = (active_mandates(bank_contract).where(blank_to_null("document_key").isNotNull())
                .groupBy("document_key").agg(F.min_by(F.struct("bank_contract_id", "bank_id"), "bank_contract_id").alias("_reuse")))
    df = df.join(reusable, "document_key", "left")
    if contracts is not None:
        k = (contracts.where(blank_to_null("document_key").isNotNull()).groupBy("document_key")
             .agg(F.min_by(F.struct("contract_id", "signed_date"), "contract_id").alias("_contract")))
        df = df.join(k, "document_key", "left")
    else:
        df = df.withColumn("_contract", F.lit(None).cast("struct<contract_id:bigint,signed_date:date>"))
    ok = F.size("errors") == 0
    df = df.withColumn("_create", ok & F.col("_reuse").isNull())
    created = new_ids(df.where("_create").crossJoin(_max_key(bank_contract, "bank_contract_id", "_base")),
                      ["request_id"], F.col("_base"), "bank_contract_id")
    signed = F.coalesce(F.col("_contract.signed_date"), F.col("signed_date"))
    with_contract = F.col("_contract.contract_id").isNotNull()
    created = (created.withColumn("_signed", F.when(with_contract, signed))
               .withColumn("_start", F.coalesce(signed, as_of_date(as_of))))
    # The bank: the customer's existing bank with this number, else a new registration.
    existing = (banks.where(F.col("cust_id").isNotNull()).groupBy("cust_id", "bank_account")
                .agg(F.min("bank_id").alias("_bank"), F.min_by("document_key", "bank_id").alias("_bank_key")))
    created = created.join(existing, ["cust_id", "bank_account"], "left")
    reg = bank_register(created.where(F.col("_bank").isNull()).select(
        F.col("bank_contract_id").alias("request_id"), "cust_id", "bank_type", "bank_account", "bank_account_name",
        "document_key"), banks, blocked_accounts, known_customers, as_of=as_of)
    reg_ids = reg.results.select(F.col("request_id").alias("bank_contract_id"), F.col("bank_id").alias("_reg_bank"))
    created = created.join(reg_ids, "bank_contract_id", "left").withColumn("bank_id", F.coalesce("_bank", "_reg_bank"))
    new_mandates = created.select(
        "bank_contract_id", "cust_id", "signatory_contact_id", F.col("_contract.contract_id").alias("contract_id"), "bank_id",
        F.when(F.col("_signed").isNotNull(), F.lit("ACTIVE")).otherwise(F.lit("NEW")).alias("status"), "bank_type",
        F.lit("NEW").alias("sync_status"), F.col("_signed").alias("signed_date"), F.col("_start").alias("start_date"),
        F.lit(None).cast(T.DateType()).alias("end_date"), as_of_ts(as_of).alias("inserted_date"),
        F.lit(None).cast(T.TimestampNTZType()).alias("updated_date"), "document_key", "signatory_email", "signatory_name",
        "signatory_personal_tax_num", "bank_account_name", "bank_account",
        F.lit(None).cast("string").alias("bank_authorization_key"), F.lit(None).cast("string").alias("bank_reg_key"),
        F.lit(None).cast("string").alias("error"))
    refreshed = created.where(F.col("_bank").isNotNull()).groupBy("_bank").agg(
        F.max_by(F.struct("document_key", "_bank_key"), "bank_contract_id").alias("m"))
    bank_changes = refreshed.select(
        F.col("_bank").alias("bank_id"),
        F.when(F.col("m.document_key").eqNullSafe(blank_to_null(F.col("m._bank_key"))), F.lit("NEEDS_REVIEW"))
        .otherwise(F.lit("NEW")).alias("new_status"),
        F.col("m.document_key").alias("document_key"))
    results = df.join(created.select("request_id", F.col("bank_contract_id").alias("_new_id"), F.col("bank_id").alias("_new_bank")),
                      "request_id", "left").select(
        "request_id",
        F.coalesce("_reuse.bank_contract_id", "_new_id").alias("bank_contract_id"),
        F.coalesce("_reuse.bank_id", "_new_bank").alias("bank_id"),
        F.when(~ok, F.lit("REJECTED")).when(F.col("_reuse").isNotNull(), F.lit("REUSED")).otherwise(F.lit("CREATED")).alias("outcome"),
        "errors")
    return MandateCreate(results, new_mandates, reg.new_banks, bank_changes)


# --- signing mandates -------------------------------------------------------------------

class MandateSign(NamedTuple):
    results: DataFrame   # signature_id, bank_contract_id, outcome (SIGNED, REJECTED), errors
    mandates: DataFrame  # signed mandates: bank_contract_id, signed_date, new_status


def mandate_sign(signatures: DataFrame, bank_contract: DataFrame) -> MandateSign:
    """Sign pending mandates from signatures (signature_id, document_key, signed_date).

    The document key selects the mandate (the lowest id when several carry
    it).  A signature needs a key, a date and a known mandate that is not yet
    signed and is PENDING or NEEDS_REVIEW; the first dated signature per mandate
    signs it and sets it ACTIVE, later ones find it signed.
    """
    by_key = (bank_contract.where(blank_to_null("document_key").isNotNull()).groupBy("document_key")
              .agg(F.min_by(F.struct("bank_contract_id", "signed_date", "status"), "bank_contract_id").alias("m")))
    df = signatures.withColumn("document_key", blank_to_null("document_key")).join(by_key, "document_key", "left")
    first = (df.where(F.col("m").isNotNull() & F.col("signed_date").isNotNull()).groupBy(F.col("m.bank_contract_id").alias("_mid"))
             .agg(F.min("signature_id").alias("_first")))
    df = df.join(first, F.col("m.bank_contract_id") == F.col("_mid"), "left")
    found = F.col("m").isNotNull()
    errors = error_list(
        (F.col("document_key").isNull(), "NO_DOCUMENT_KEY"),
        (F.col("document_key").isNotNull() & ~found, "UNKNOWN_DOCUMENT_KEY"),
        (found & (F.col("m.signed_date").isNotNull() | (F.col("signature_id") > F.col("_first"))), "ALREADY_SIGNED"),
        (found & F.col("m.signed_date").isNull() & ~F.coalesce(F.col("m.status").isin("PENDING", "NEEDS_REVIEW"), F.lit(False)),
         "NOT_PENDING"),
        (F.col("signed_date").isNull(), "NO_SIGNED_DATE"),
    )
    df = df.withColumn("errors", errors)
    ok = F.size("errors") == 0
    results = df.select("signature_id", F.col("m.bank_contract_id").alias("bank_contract_id"),
                        F.when(ok, F.lit("SIGNED")).otherwise(F.lit("REJECTED")).alias("outcome"), "errors")
    mandates = df.where(ok).select(F.col("m.bank_contract_id").alias("bank_contract_id"), "signed_date",
                                   F.lit("ACTIVE").alias("new_status"))
    return MandateSign(results, mandates)


# --- provider results ---------------------------------------------------------------------

class ProviderResults(NamedTuple):
    results: DataFrame       # result_id, bank_contract_id, outcome (AUTHORISED, ERROR_STORED, REJECTED), errors
    mandates: DataFrame      # bank_contract_id, bank_authorization_key, error
    banks: DataFrame         # bank_id, bank_account_key, bank_authorization_key, new_status
    transactions: DataFrame  # validation withdrawals of newly authorised banks


def mandate_apply_results(results: DataFrame, bank_contract: DataFrame, banks: DataFrame,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> ProviderResults:
    """Store the provider's answers (result_id, bank_contract_id, bank_account_key,
    bank_authorization_key, error_message) on mandates that have no authorisation key yet.

    The mandate must exist, be active with a bank, and have no key.  An
    answer with a key and no error stores it on the mandate and its bank;
    otherwise the error text is stored on the mandate, until a later answer
    brings a key.  Answers after the first accepted key find it set.  A NEW bank that
    then has both keys gets a validation withdrawal and becomes ACTIVE.
    """
    res = _ensure(results, {"bank_account_key": "string", "bank_authorization_key": "string", "error_message": "string"})
    m = bank_contract.select("bank_contract_id", F.struct("status", "end_date", "bank_id", "bank_authorization_key").alias("m"))
    df = res.join(m, "bank_contract_id", "left")
    known = F.col("m").isNotNull()
    active = (F.col("m.status") == "ACTIVE") & F.col("m.end_date").isNull()
    answered = is_blank("error_message") & ~is_blank("bank_authorization_key")
    usable = active & F.col("m.bank_id").isNotNull() & F.col("m.bank_authorization_key").isNull() & answered
    first = df.where(usable).groupBy("bank_contract_id").agg(F.min("result_id").alias("_first"))
    df = df.join(first, "bank_contract_id", "left")
    has_key = F.col("m.bank_authorization_key").isNotNull() | F.coalesce(F.col("result_id") > F.col("_first"), F.lit(False))
    errors = error_list(
        (~known, "UNKNOWN_MANDATE"),
        (known & ~F.coalesce(active, F.lit(False)), "MANDATE_NOT_ACTIVE"),
        (known & F.col("m.bank_id").isNull(), "MANDATE_WITHOUT_BANK"),
        (known & has_key, "AUTHORISATION_KEY_EXISTS"),
        (~is_blank("error_message"), "PROVIDER_ERROR"),
        (is_blank("bank_authorization_key"), "NO_AUTHORISATION_KEY"),
    )
    df = df.withColumn("errors", errors)
    authorised = F.size("errors") == 0
    store_error = known & ~has_key & ~authorised
    provider_error = F.concat_ws("; ", F.when(~is_blank("error_message"), F.col("error_message")),
                                 F.array_join(F.filter("errors", lambda e: e != "NO_AUTHORISATION_KEY"), "; "))
    outcomes = df.select("result_id", "bank_contract_id",
                         F.when(authorised, F.lit("AUTHORISED")).when(store_error, F.lit("ERROR_STORED"))
                         .otherwise(F.lit("REJECTED")).alias("outcome"), "errors")
    last = F.max_by(F.struct(F.when(authorised, F.col("bank_authorization_key")).alias("bank_authorization_key"),
                             F.when(~authorised, F.nullif(provider_error, F.lit(""))).alias("error")), "result_id")
    mandates = (df.where(authorised | store_error).groupBy("bank_contract_id").agg(last.alias("last"))
                .select("bank_contract_id", "last.bank_authorization_key", "last.error"))
    b = banks.select("bank_id", F.col("status").alias("bank_status"), F.col("bank_account_key").alias("_old_account_key"))
    ok = (df.where(authorised).select(F.col("m.bank_id").alias("bank_id"), "bank_contract_id", "bank_account_key",
                                      "bank_authorization_key")
          .join(b, "bank_id"))
    ok = ok.withColumn("bank_account_key", F.coalesce("_old_account_key", "bank_account_key"))
    validate = (F.col("bank_status") == "NEW") & F.col("bank_account_key").isNotNull()
    bank_rows = ok.select("bank_id", "bank_account_key", "bank_authorization_key",
                          F.when(validate, F.lit("ACTIVE")).otherwise(F.col("bank_status")).alias("new_status"))
    transactions = ok.where(validate).select(
        "bank_id", "bank_contract_id", F.lit("VALIDATION_WITHDRAW").alias("tran_type"),
        F.lit(VALIDATION_AMOUNT).cast(MONEY).alias("tran_amount"), F.lit("NEW").alias("tran_status"),
        as_of_ts(as_of).alias("tran_ts"))
    return ProviderResults(outcomes, mandates, bank_rows, transactions)


# --- linking accounts to mandates --------------------------------------------------------

class LinkRequests(NamedTuple):
    results: DataFrame  # request_id, account_id, bank_contract_id, outcome (LINKED, ALREADY_LINKED, REJECTED), errors
    links: DataFrame    # closed links and new links


def mandate_link_requests(link_requests: DataFrame, account_bank_contract: DataFrame, bank_contract: DataFrame,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> LinkRequests:
    """Link accounts to mandates (request_id, account_id, bank_contract_id).

    The mandate must exist and not be INACTIVE or ended; one request per
    account counts (the first whose mandate can be linked).  The account's open link to another mandate
    is closed the day before and a new open link starts on the run day;
    an open link to the same mandate is left alone.
    """
    m = bank_contract.select("bank_contract_id", F.struct("status", "end_date").alias("m"))
    open_links = (account_bank_contract.where(F.col("end_date").isNull()).groupBy("account_id")
                  .agg(F.max_by(F.struct("account_bank_contract_id", "bank_contract_id", "start_date"),
                                "account_bank_contract_id").alias("open")))
    df = link_requests.join(m, "bank_contract_id", "left").join(open_links, "account_id", "left")
    usable = F.col("m").isNotNull() & F.coalesce(F.col("m.status") != "INACTIVE", F.lit(True)) & F.col("m.end_date").isNull()
    first = df.where(usable).groupBy("account_id").agg(F.min("request_id").alias("_first"))
    df = df.join(first, "account_id", "left")
    errors = error_list(
        (F.col("m").isNull(), "UNKNOWN_MANDATE"),
        (F.col("m").isNotNull() & ((F.col("m.status") == "INACTIVE") | F.col("m.end_date").isNotNull()), "MANDATE_ENDED"),
        (F.coalesce(F.col("request_id") > F.col("_first"), F.lit(False)), "ACCOUNT_ALREADY_REQUESTED"),
    )
    df = df.withColumn("errors", errors)
    ok = F.size("errors") == 0
    same = F.coalesce(F.col("open.bank_contract_id") == F.col("bank_contract_id"), F.lit(False))
    results = df.select("request_id", "account_id", "bank_contract_id",
                        F.when(~ok, F.lit("REJECTED")).when(same, F.lit("ALREADY_LINKED")).otherwise(F.lit("LINKED"))
                        .alias("outcome"), "errors")
    todo = df.where(ok & ~same)
    today = as_of_date(as_of)
    closed = todo.where(F.col("open").isNotNull()).select(
        F.col("open.account_bank_contract_id").alias("account_bank_contract_id"), "account_id",
        F.col("open.bank_contract_id").alias("bank_contract_id"), F.col("open.start_date").alias("start_date"),
        F.date_sub(today, 1).alias("end_date"), F.lit(False).alias("active_flag"))
    opened = new_ids(todo.crossJoin(_max_key(account_bank_contract, "account_bank_contract_id", "_base")), ["request_id"],
                     F.col("_base"), "account_bank_contract_id").select(
        "account_bank_contract_id", "account_id", "bank_contract_id", today.alias("start_date"),
        F.lit(None).cast(T.DateType()).alias("end_date"), F.lit(True).alias("active_flag"))
    return LinkRequests(results, closed.unionByName(opened))


# --- one onboarding run ----------------------------------------------------------------------

class Onboarding(NamedTuple):
    created: MandateCreate
    signed: MandateSign
    linked: LinkRequests
    letters: DataFrame       # letters queued for new unsigned mandates
    inactivated: DataFrame   # mandates left with no open link
    mandates: DataFrame      # the mandate snapshot after the run
    banks: DataFrame         # the bank snapshot after the run


def _upsert(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace the changed columns of matching rows; other rows stay as they are."""
    cols = [c for c in changes.columns if c != key]
    ch = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_hit"))
    out = base.join(ch, key, "left")
    for c in cols:
        out = out.withColumn(c, F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.select(*base.columns)


def mandate_onboarding_run(mandate_requests: DataFrame, signatures: DataFrame, link_requests: DataFrame,
                           contacts: DataFrame, known_customers: DataFrame, bank_contract: DataFrame, banks: DataFrame,
                           account_bank_contract: DataFrame, blocked_accounts: Sequence[str],
                           contracts: DataFrame | None = None,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> Onboarding:
    """Create mandates and their banks, sign, link accounts, check links and queue letters, in that order.

    Each step reads the snapshot the previous step produced, so a mandate
    created in this run can be signed and linked in the same run, and a
    letter is queued only for mandates that are still NEW and unsigned.  The
    snapshot after each step is checkpointed, so later steps plan and
    recompute from stored rows.
    """
    created = mandate_create(mandate_requests, contacts, bank_contract, banks, known_customers, blocked_accounts, contracts, as_of)
    created = MandateCreate(*[materialize(df) for df in created])
    mandates = bank_contract.unionByName(created.new_mandates.select(*bank_contract.columns))
    banks_after = banks.unionByName(created.new_banks.select(*banks.columns))
    banks_after = materialize(_upsert(banks_after, created.bank_changes.select(
        "bank_id", F.col("new_status").alias("status"), "document_key"), "bank_id"))
    signed = MandateSign(*[materialize(df) for df in mandate_sign(signatures, mandates)])
    mandates = materialize(_upsert(mandates, signed.mandates.select(
        "bank_contract_id", "signed_date", F.col("new_status").alias("status")), "bank_contract_id"))
    linked = LinkRequests(*[materialize(df) for df in mandate_link_requests(link_requests, account_bank_contract, mandates, as_of)])
    links = materialize(_upsert(account_bank_contract, linked.links, "account_bank_contract_id").unionByName(
        linked.links.join(account_bank_contract.select("account_bank_contract_id"), "account_bank_contract_id", "left_anti")
        .select(*account_bank_contract.columns)))
    check = mandate_link_account(links, mandates)
    mandates = _upsert(mandates, check.inactivated.select("bank_contract_id", F.col("new_status").alias("status")),
                       "bank_contract_id")
    letters = mandate_letters(mandates, links)
    return Onboarding(created, signed, linked, letters.customer_letters, check.inactivated, letters.mandates, banks_after)


def onboarding_summary(run: Onboarding) -> DataFrame:
    """One row per request or change of an onboarding run: step, key, outcome, errors."""
    def rows(df: DataFrame, step: str, key: Column, outcome: Column, errors: Column) -> DataFrame:
        return df.select(F.lit(step).alias("step"), key.cast("bigint").alias("id"), outcome.alias("outcome"),
                         errors.alias("errors"))
    empty = F.array().cast("array<string>")
    return (rows(run.created.results, "MANDATE_REQUEST", F.col("request_id"), F.col("outcome"), F.col("errors"))
            .unionByName(rows(run.created.new_banks, "BANK_REGISTERED", F.col("bank_id"), F.lit("CREATED"), empty))
            .unionByName(rows(run.signed.results, "SIGNATURE", F.col("signature_id"), F.col("outcome"), F.col("errors")))
            .unionByName(rows(run.linked.results, "LINK_REQUEST", F.col("request_id"), F.col("outcome"), F.col("errors")))
            .unionByName(rows(run.inactivated, "MANDATE_INACTIVATED", F.col("bank_contract_id"), F.col("new_status"), empty))
            .unionByName(rows(run.letters, "LETTER_QUEUED", F.col("bank_contract_id"), F.col("send_status"), empty)))
