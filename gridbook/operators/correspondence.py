"""Letters to send for new mandates, their account lines, and batches of the outbox per channel.

New mandates queue rows of two kinds: ``cust_send`` (one letter to a customer) and ``account_send`` (one line
per supply account that the letter concerns).  A row has queue, send_id, template_code, cust_id, account_id,
bank_contract_id, language_code, send_status, document_key and sent_date, and starts PENDING.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridbook.functions.common import DEFAULT_AS_OF, as_of_date, blank_to_null, bounded_broadcast, is_blank
from gridbook.functions.ids import new_ids
from gridbook.operators.mandates import MandateLetters

QUEUE_COLUMNS = ["queue", "send_id", "template_code", "cust_id", "account_id", "bank_contract_id", "language_code",
                 "send_status", "document_key", "sent_date"]
# Templates whose account letters carry no account merge fields (invoices and certified collections).
NO_ACCOUNT_FIELDS_TEMPLATES = ("INVOICE", "CERTIFIED_COLLECTIONS")
# Default number of outbox rows per batch when the provider sets none.
DEFAULT_BATCH_SIZE = 50
# Subject placeholders and the outbox column that fills each.
SUBJECT_PLACEHOLDERS = {"{{FIRST_NAME}}": "first_name", "{{LAST_NAME}}": "last_name",
                        "{{Account_Num}}": "account_num", "{{Tracking_ID}}": "tracking_id"}

TEMPLATE_SCHEMA = ("template_code string, url string, file_prefix string, create_pdf_flag boolean, send_email_flag boolean, "
                   "extract_pdf_pages_flag boolean, send_text_flag boolean, email_provider string, language_code string, "
                   "subject string")
# Letters are PDFs sent by e-mail through the default provider, with a subject per language.
DEFAULT_TEMPLATES = [
    ("BANK_MANDATE", "https://sign.example/mandate/", "mandate", True, True, False, False, "SMTP", "IT",
     "Mandato SEPA {{Account_Num}} - {{FIRST_NAME}} {{LAST_NAME}}"),
    ("BANK_MANDATE", "https://sign.example/mandate/", "mandate", True, True, False, False, "SMTP", "EN",
     "SEPA mandate {{Account_Num}} - {{FIRST_NAME}} {{LAST_NAME}}"),
    ("ORDER_CONTRACT", "https://sign.example/contract/", "contract", True, True, False, False, "SMTP", "IT",
     "Contratto di fornitura - {{FIRST_NAME}} {{LAST_NAME}}"),
    ("ORDER_CONTRACT", "https://sign.example/contract/", "contract", True, True, False, False, "SMTP", "EN",
     "Supply contract - {{FIRST_NAME}} {{LAST_NAME}}"),
    ("ORDER_WELCOME", "https://sign.example/welcome/", "welcome", True, True, False, False, "SMTP", "IT",
     "Benvenuto {{FIRST_NAME}} {{LAST_NAME}}"),
    ("ORDER_WELCOME", "https://sign.example/welcome/", "welcome", True, True, False, False, "SMTP", "EN",
     "Welcome {{FIRST_NAME}} {{LAST_NAME}}"),
]
# Provider batch sizes that override the default.
DEFAULT_PROVIDER_LIMITS = [("SMTP", 50), ("PEC", 20), ("SMS_GATEWAY", 100)]


def default_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_TEMPLATES, TEMPLATE_SCHEMA)


def default_provider_limits(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_PROVIDER_LIMITS, "email_provider string, throttle int")


def send_queues(letters: MandateLetters, ord_customers: DataFrame, base_send_id: int = 0) -> DataFrame:
    """The queue rows of queued mandate letters: one ``cust_send`` row per letter and one
    ``account_send`` row per account line, numbered in (mandate, account) order.

    The letter's language is the customer's (from its lowest order customer).
    """
    lang = (ord_customers.where(F.col("cust_id").isNotNull()).groupBy("cust_id")
            .agg(F.min_by("language_code", "ord_cust_id").alias("language_code")))
    cust = letters.customer_letters.join(lang, "cust_id", "left").select(
        F.lit("cust_send").alias("queue"), "template_code", "cust_id", F.lit(None).cast("bigint").alias("account_id"),
        "bank_contract_id", "language_code", F.col("send_status"))
    owners = letters.customer_letters.select("bank_contract_id", "cust_id", "template_code")
    acct = letters.account_lines.join(owners, "bank_contract_id").join(lang, "cust_id", "left").select(
        F.lit("account_send").alias("queue"), "template_code", "cust_id", "account_id", "bank_contract_id",
        "language_code", F.col("send_status"))
    rows = cust.unionByName(acct).withColumn("_acct", F.coalesce("account_id", F.lit(-1)))
    rows = new_ids(rows, ["queue", "bank_contract_id", "_acct"], F.lit(base_send_id), "send_id", bucket_by="bank_contract_id")
    return rows.select("queue", "send_id", "template_code", "cust_id", "account_id", "bank_contract_id", "language_code",
                       "send_status", F.lit(None).cast("string").alias("document_key"),
                       F.lit(None).cast(T.DateType()).alias("sent_date"))


def _customers(ord_customers: DataFrame) -> DataFrame:
    """Master customer fields: the lowest promoted order customer of each customer, and the greatest tax
    numbers over all of them."""
    c = ord_customers.where(F.col("cust_id").isNotNull())
    return c.groupBy("cust_id").agg(
        F.min_by(F.struct("cust_name", "address", "city", "zip", "esco_code", "birth_date"), "ord_cust_id").alias("c"),
        F.max("personal_tax_num").alias("personal_tax_num"), F.max("business_tax_num").alias("business_tax_num"))


def _wl_contacts(ord_contacts: DataFrame, ord_customers: DataFrame) -> DataFrame:
    """The addressee (WL) contacts of each customer; a customer with several gets a letter row for each."""
    owners = ord_customers.where(F.col("cust_id").isNotNull()).select("ord_cust_id", "cust_id")
    return (ord_contacts.where(F.col("contact_type") == "WL").join(owners, "ord_cust_id")
            .select("cust_id", "title", "first_name", "last_name", "email1", "phone1", "phone1_ext")
            .dropDuplicates())


def _templates(templates: DataFrame) -> DataFrame:
    return bounded_broadcast(templates.select("template_code", "url").distinct(), 10_000)


def merge_fields_account(queues: DataFrame, accounts: DataFrame, ord_customers: DataFrame, ord_contacts: DataFrame,
                         templates: DataFrame) -> DataFrame:
    """Merge fields of PENDING account letters: the account, its customer and the customer's addressee
    contact.  Invoice and certified-collection letters are skipped."""
    q = queues.where((F.col("queue") == "account_send") & (F.col("send_status") == "PENDING")
                     & ~F.col("template_code").isin(*NO_ACCOUNT_FIELDS_TEMPLATES))
    a = accounts.select("account_id", "account_num", "commodity", "facility", "meter_num", "suspension_date",
                        "utility_code")
    df = (q.join(a, "account_id", "left").join(_customers(ord_customers), "cust_id", "left")
          .join(_wl_contacts(ord_contacts, ord_customers), "cust_id", "left")
          .join(_templates(templates), "template_code", "left"))
    return df.select(
        F.col("queue").alias("table_name"), F.col("send_id").alias("primary_key"), "template_code", "language_code",
        F.col("c.cust_name").alias("ACCOUNT_NAME"), F.col("account_num").alias("ACCOUNT_NUM"),
        F.col("c.address").alias("ADDRESS"), F.col("c.city").alias("CITY"), F.col("commodity").alias("COMMODITY"),
        F.col("c.cust_name").alias("CUST_NAME"), F.col("email1").alias("EMAIL1"), F.col("c.esco_code").alias("ESCO"),
        F.col("facility").alias("FACILITY"), F.col("first_name").alias("FIRST_NAME"), F.col("last_name").alias("LAST_NAME"),
        F.col("meter_num").alias("METER_NUM"), F.col("phone1").alias("PHONE1"), F.col("title").alias("TITLE"),
        F.col("suspension_date").alias("ACCOUNT_SUSPENSION_DATE"), F.col("utility_code").alias("UTILITY"),
        F.col("c.zip").alias("ZIP"))


def _channel_filter(channel: str) -> Column:
    flags = {"PDF": "create_pdf_flag", "EMAIL": "send_email_flag", "EXTRACT": "extract_pdf_pages_flag",
             "TEXT": "send_text_flag"}
    if channel not in flags:
        raise ValueError(f"unknown channel {channel!r}; expected one of {sorted(flags)}")
    return F.coalesce(F.col(flags[channel]), F.lit(False))


def outbox_batch(outbox_rows: DataFrame, templates: DataFrame, channel: str, provider: str | None = None,
                 provider_limits: DataFrame | None = None, limit: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The next batch of the outbox for one channel (PDF, EMAIL, EXTRACT, TEXT) and provider.

    A known provider's batch size replaces ``limit``; an unknown or absent
    provider filters nothing.  The subject of the letter's language gets its
    placeholders filled (NULL values as empty text).  The batch is the first
    rows by (queue, send id): a top-k, so only k rows per task move.
    """
    size = limit
    known = False
    if provider is not None and provider_limits is not None:
        hit = provider_limits.where(F.col("email_provider") == provider).select("throttle").limit(1).collect()
        if hit:
            size, known = int(hit[0]["throttle"]), True
    t = bounded_broadcast(templates, 10_000)
    df = outbox_rows.join(t, ["template_code", "language_code"], "left")
    df = df.where(_channel_filter(channel))
    if known:
        df = df.where(F.col("email_provider") == provider)
    subject = F.col("subject")
    for placeholder, col in SUBJECT_PLACEHOLDERS.items():
        subject = F.replace(subject, F.lit(placeholder), F.coalesce(F.col(col).cast("string"), F.lit("")))
    return (df.select("queue", "send_id", "to_email", subject.alias("email_subject"), "file_name", "email_provider")
            .orderBy("queue", "send_id").limit(size))

