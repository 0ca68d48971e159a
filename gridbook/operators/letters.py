"""Queued letters: merge fields for the renderer, its answers, and the documents that wait to be sent.

Letters come from three queues: to order customers (ORD_CUST), about one order (ORD_ACCOUNT, enclosed in a
letter of the first kind) and to customers with a mandate (CUST).  Values go into the fields as stored.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbook.functions.common import DEFAULT_AS_OF, as_of_date, as_of_ts, blank_to_null
from gridbook.operators.mandates import account_number_list
from gridbook.operators.orders import distinct_orders

# Days from the letter to the announced direct-debit date.
DEBIT_NOTICE_DAYS = 3
CUSTOMER_FIELDS = ("cust_name", "birth_date", "address", "city", "zip", "esco_code")
# Entity that each queue's letters are about: its column, and its name in file names.
ENTITIES = {"CUST": ("cust_id", "cust"), "ORD_ACCOUNT": ("ord_account_id", "ord_account"), "ORD_CUST": ("ord_cust_id", "ord_cust")}


# --- merge fields ----------------------------------------------------------------------

def _addressees(ord_contacts: DataFrame) -> DataFrame:
    """The contacts (type WL) that letters to an order customer go to."""
    return ord_contacts.where(F.col("contact_type") == "WL").select(
        "ord_cust_id", "ord_contact_id", "title", "first_name", "last_name", "email1", "phone1", "phone1_ext", "phone2", "phone2_ext", "cell_phone")


def _phone(facility: Column) -> Column:
    """Number and extension to print: business customers have their first number, private ones their second, both else the mobile."""
    choice = lambda number, ext: F.struct(F.col(number).alias("number"), ext.alias("ext"))
    private = F.when(F.col("phone2").isNotNull(), choice("phone2", F.col("phone2_ext"))).otherwise(choice("cell_phone", F.lit(None).cast("string")))
    business = F.when(F.col("phone1").isNotNull(), choice("phone1", F.col("phone1_ext"))).otherwise(private)
    return F.when(facility == "RESI", private).when(facility == "COMM", business)


def _pending(letters: DataFrame, queue: str) -> DataFrame:
    return letters.where((F.col("queue") == queue) & (F.col("status") == "PENDING"))


def merge_fields_order_cust(letters: DataFrame, ord_customers: DataFrame, ord_contacts: DataFrame) -> DataFrame:
    """Fields of pending letters to order customers, one row per letter and addressee."""
    df = (_pending(letters, "ORD_CUST").select("letter_id", "ord_cust_id", "cust_facility", F.concat("template_url", "web_reg_key").alias("url"))
          .join(ord_customers.select("ord_cust_id", *CUSTOMER_FIELDS), "ord_cust_id").join(_addressees(ord_contacts), "ord_cust_id", "left")
          .withColumn("phone", _phone(F.col("cust_facility"))))
    return df.select("letter_id", "ord_contact_id", *CUSTOMER_FIELDS, "title", "first_name", "last_name", "email1",
                     F.col("phone.number").alias("phone1"), F.col("phone.ext").alias("phone1_ext"), "url")


def merge_fields_order_account(letters: DataFrame, ord_accounts: DataFrame, contracts: DataFrame, ord_customers: DataFrame,
                               ord_contacts: DataFrame) -> DataFrame:
    """Fields of pending letters about orders, one row per letter and addressee.

    What the supply contract says goes before what the order says.  Customer, addressee and link come from
    the enclosing letter; without one, or without a contract, their fields stay NULL.
    """
    agreed = ("account_num", "bank_account", "commodity", "facility")
    sold = ("meter_num", "gas_use_type", "tax_rate")
    orders = distinct_orders(ord_accounts).select("ord_account_id", F.struct(*agreed).alias("o"), *sold)
    terms = contracts.select("contract_id", F.struct(*agreed).alias("c"), F.col("proposed_flow_date").alias("activation_date"))
    parents = letters.where(F.col("queue") == "ORD_CUST").select(F.col("letter_id").alias("parent_letter_id"), "ord_cust_id", "cust_facility", "web_reg_key")
    df = (_pending(letters, "ORD_ACCOUNT").select("letter_id", "ord_account_id", "contract_id", "parent_letter_id", "template_url")
          .join(orders, "ord_account_id").join(terms, "contract_id", "left").join(parents, "parent_letter_id", "left")
          .join(ord_customers.select("ord_cust_id", "cust_name"), "ord_cust_id", "left").join(_addressees(ord_contacts), "ord_cust_id", "left")
          .withColumn("phone", _phone(F.col("cust_facility"))))
    return df.select("letter_id", "ord_contact_id", *[F.coalesce(f"c.{name}", f"o.{name}").alias(name) for name in agreed], "activation_date", *sold,
                     "cust_name", "first_name", "last_name", "email1", F.col("phone.number").alias("phone1"), F.col("phone.ext").alias("phone1_ext"),
                     F.concat("template_url", "web_reg_key").alias("url"))


def merge_fields_cust(letters: DataFrame, ord_customers: DataFrame, ord_contacts: DataFrame, bank_contract: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fields of pending letters to customers: the mandate's bank account, the announced debit date and the link to sign.

    A customer's data are those of its lowest order customer; the addressees of all its order customers get a row each.
    """
    linked = ord_customers.where(F.col("cust_id").isNotNull())
    customers = linked.groupBy("cust_id").agg(F.min_by(F.struct(*CUSTOMER_FIELDS), "ord_cust_id").alias("c"))
    addressees = _addressees(ord_contacts).join(linked.select("ord_cust_id", "cust_id"), "ord_cust_id").drop("ord_cust_id")
    df = (_pending(letters, "CUST").select("letter_id", "cust_id", "bank_contract_id", F.concat("template_url", "web_reg_key").alias("url"))
          .join(customers, "cust_id").join(addressees, "cust_id", "left")
          .join(bank_contract.select("bank_contract_id", "bank_account"), "bank_contract_id", "left"))
    return df.select("letter_id", "ord_contact_id", "c.*", "bank_account", F.date_add(as_of_date(as_of), DEBIT_NOTICE_DAYS).alias("due_date"),
                     "title", "first_name", "last_name", "email1", "phone1", "phone1_ext", "url")


def merge_field_feed(order_account: DataFrame, order_cust: DataFrame, cust: DataFrame) -> DataFrame:
    """The fields of all queues in one table, with NULL for fields that a queue doesn't have."""
    stacked = None
    for queue, fields in (("ORD_ACCOUNT", order_account), ("ORD_CUST", order_cust), ("CUST", cust)):
        rows = fields.withColumn("queue", F.lit(queue))
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    return stacked.select("letter_id", "ord_contact_id", "queue", *CUSTOMER_FIELDS, "account_num", "bank_account", "commodity", "facility", "activation_date",
                          "meter_num", "gas_use_type", "tax_rate", "due_date", "title", "first_name", "last_name", "email1", "phone1", "phone1_ext", "url")


# --- the outbox ------------------------------------------------------------------------

def outbox(letters: DataFrame, ord_customers: DataFrame, ord_accounts: DataFrame, ord_contacts: DataFrame,
           account_bank_contract: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rendered letters that wait to be sent, one row per addressee.

    Each has its file name, with a mandate the accounts it covers, and what a batch needs: template, language and e-mail.
    """
    customers = ord_customers.select("ord_cust_id", "cust_id")
    orders = distinct_orders(ord_accounts).select("ord_account_id", "ord_cust_id")
    # Whom a letter goes to: the order customers behind each entity.
    behind = {"CUST": customers.where(F.col("cust_id").isNotNull()).select(F.col("cust_id").alias("entity_id"), "ord_cust_id"),
              "ORD_ACCOUNT": orders.select(F.col("ord_account_id").alias("entity_id"), "ord_cust_id"),
              "ORD_CUST": customers.select(F.col("ord_cust_id").alias("entity_id"), "ord_cust_id")}
    contacts = _addressees(ord_contacts).select("ord_cust_id", F.struct("ord_contact_id", "first_name", "last_name", "email1").alias("contact"))
    numbers = account_number_list(account_bank_contract, accounts)
    waiting = letters.where(F.col("status") == "HTML_CREATED")
    found = None
    for queue, (column, entity) in ENTITIES.items():
        addressed = behind[queue].join(contacts, "ord_cust_id").select("entity_id", "contact")
        rows = (waiting.where(F.col("queue") == queue)
                .select("letter_id", "queue", F.col(column).alias("entity_id"), "bank_contract_id", "template_code", "language_code", F.lit(entity).alias("entity"))
                .join(behind[queue], "entity_id", "left_semi").join(addressed, "entity_id", "left"))
        found = rows if found is None else found.unionByName(rows)
    name = F.concat_ws(".", F.concat("entity", F.lit("_send")), "letter_id", "entity", "entity_id", F.lit("pdf"))
    of_mandate = F.when(F.col("queue") == "CUST", F.col("bank_contract_id"))
    return (found.withColumn("bank_contract_id", of_mandate).join(numbers, "bank_contract_id", "left")
            .select("letter_id", "contact.ord_contact_id", "queue", "entity_id", name.alias("file_name"), "contact.first_name", "contact.last_name", "account_nums",
                    "template_code", "language_code", F.col("contact.email1").alias("to_email"), "bank_contract_id"))


# --- the renderer's answers ------------------------------------------------------------

def _waits() -> Column:
    """Whether a letter waits for its document: its PDF is there, or it needs none."""
    return (F.col("status") == "PDF_CREATED") | ((F.col("status") == "HTML_CREATED") & ~F.col("create_pdf_flag"))


def accepted_results(letters: DataFrame, letter_results: DataFrame) -> DataFrame:
    """The first answer to each waiting letter, which ends its waiting: letter_id, letter_result_id, document_key (blank: NULL) and error."""
    fitting = letter_results.join(letters.where(_waits()).select("letter_id", "queue"), ["letter_id", "queue"])
    first = fitting.groupBy("letter_id").agg(F.min_by(F.struct("letter_result_id", blank_to_null("document_key").alias("document_key"), "error"), "letter_result_id").alias("r"))
    return first.select("letter_id", "r.*")


class DocumentResults(NamedTuple):
    results: DataFrame  # one row per answer: the letter's new status, or why the answer was refused
    letters: DataFrame  # the letter snapshot with the accepted answers


def document_results(letters: DataFrame, letter_results: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DocumentResults:
    """Store the renderer's answers on the letters.

    The first answer to a waiting letter stores its key and makes the letter DOCUMENT_CREATED, or DOCUMENT_FAILED if
    it carries an error.  Letters about orders are sent with that and get the time.  Answers for unknown letters or
    the wrong queue, for letters that wait for none, and later answers are refused.
    """
    accepted = accepted_results(letters, letter_results)
    status = F.when(F.col("error").isNull(), F.lit("DOCUMENT_CREATED")).otherwise(F.lit("DOCUMENT_FAILED"))
    known = letters.select("letter_id", "queue", F.coalesce(_waits(), F.lit(False)).alias("waits"))
    winners = accepted.select("letter_result_id", F.lit(True).alias("accepted"))
    refused = (F.when(F.col("waits").isNull(), F.lit("UNKNOWN_LETTER")).when(~F.col("waits"), F.lit("NOT_WAITING"))
               .when(F.col("accepted").isNull(), F.lit("ALREADY_ANSWERED")))
    results = (letter_results.join(known, ["letter_id", "queue"], "left").join(winners, "letter_result_id", "left")
               .select("letter_result_id", "queue", "letter_id", refused.alias("refused"), F.when(refused.isNull(), status).alias("new_status")))
    news = accepted.select("letter_id", F.struct("document_key", status.alias("status")).alias("new"))
    answered = F.col("new").isNotNull()
    sent = answered & (F.col("new.status") == "DOCUMENT_CREATED") & (F.col("queue") == "ORD_ACCOUNT")
    after = (letters.join(news, "letter_id", "left")
             .withColumns({"document_key": F.when(answered, F.col("new.document_key")).otherwise(F.col("document_key")),
                           "status": F.coalesce("new.status", "status"), "sent_ts": F.when(sent, as_of_ts(as_of)).otherwise(F.col("sent_ts"))})
             .select(*letters.columns))
    return DocumentResults(results, after)


class PropagatedKeys(NamedTuple):
    report: DataFrame         # table_name, row_id, document_key, letter_result_id
    bank_contract: DataFrame  # the mandate snapshot with the new keys
    contracts: DataFrame      # the contract snapshot with the new keys


def document_key_propagate(letters: DataFrame, letter_results: DataFrame, bank_contract: DataFrame, contracts: DataFrame) -> PropagatedKeys:
    """Copy document keys from answered letters to the mandate (CUST) or the supply contract (ORD_ACCOUNT) they are about.

    Each letter passes on the answer that ended its waiting, also a failed or blank one; of several letters about one
    row the latest answer counts.
    """
    answers = accepted_results(letters, letter_results).join(letters.select("letter_id", "queue", "bank_contract_id", "contract_id"), "letter_id")

    def keys(queue: str, target: DataFrame, row_id: str) -> DataFrame:
        return (answers.where(F.col("queue") == queue).groupBy(row_id).agg(F.max_by(F.struct("document_key", "letter_result_id"), "letter_result_id").alias("new"))
                .join(target.select(row_id), row_id, "left_semi"))

    def updated(target: DataFrame, new: DataFrame, row_id: str) -> DataFrame:
        key = F.when(F.col("new").isNotNull(), F.col("new.document_key")).otherwise(F.col("document_key"))
        return target.join(new, row_id, "left").withColumn("document_key", key).select(*target.columns)

    mandates, supply = keys("CUST", bank_contract, "bank_contract_id"), keys("ORD_ACCOUNT", contracts, "contract_id")
    row = lambda new, name, row_id: new.select(F.lit(name).alias("table_name"), F.col(row_id).alias("row_id"), "new.*")
    report = row(mandates, "MANDATE", "bank_contract_id").unionByName(row(supply, "CONTRACT", "contract_id"))
    return PropagatedKeys(report, updated(bank_contract, mandates, "bank_contract_id"), updated(contracts, supply, "contract_id"))
