"""Declared schemas of the domain tables and a lazy table reader.

Each table is one Parquet snapshot (a file or a folder of files) named
``<table>.parquet`` under a snapshot folder.  Reading with the declared schema
skips schema inference over many files and fails fast on drift; Spark still
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_D, _TS = T.DateType(), T.TimestampNTZType()
_MONEY, _RATE, _MEASURE = T.DecimalType(18, 2), T.DecimalType(18, 6), T.DecimalType(18, 4)


def _schema(spec: str) -> T.StructType:
    kinds = {"L": _L, "I": _I, "S": _S, "B": _B, "D": _D, "TS": _TS,
             "MONEY": _MONEY, "RATE": _RATE, "MEASURE": _MEASURE}
    fields = []
    for item in spec.split():
        name, kind = item.split(":")
        fields.append(T.StructField(name, kinds[kind], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "ord_customers": _schema(
        "ord_cust_id:L cust_id:L cust_num:S cust_name:S address:S city:S zip:S esco_code:S "
        "language_code:S birth_date:D personal_tax_num:S business_tax_num:S legacy_seq_num:I "
        "status:S inserted_ts:TS"),
    "ord_contacts": _schema(
        "ord_contact_id:L ord_cust_id:L contact_type:S title:S first_name:S last_name:S phone1:S "
        "phone1_ext:S phone2:S phone2_ext:S cell_phone:S email1:S email2:S personal_tax_num:S "
        "processed_ts:TS"),
    "ord_accounts": _schema(
        "ord_account_id:L ord_cust_id:L account_id:L utility_code:S esco_code:S commodity:S "
        "facility:S account_num:S status:S sale_type:S contract_id:L csr_id:L verif_ts:TS "
        "signup_date:D signed_flag:B bank_type:S bank_account:S bank_account_name:S gas_use_type:S "
        "meter_num:S tax_district:S tax_rate:RATE hold_type:S same_call_green_upgrade_flag:B "
        "inserted_ts:TS"),
    "accounts": _schema(
        "account_id:L cust_id:L utility_code:S esco_code:S commodity:S account_num:S "
        "esco_account_num:S facility:S status:S verif_date:D enroll_date:D accept_date:D "
        "start_date:D end_date:D cancel_date:D cancel_reason:S utility_cancelled_flag:B "
        "green_rate_code:S need_rate_change_flag:B suspension_status:S suspension_date:D "
        "dual_billing_date:D billing_type:S force_history_flag:B meter_num:S annual_usage:MEASURE "
        "peak_demand:MEASURE updated_ts:TS"),
    "account_actions": _schema(
        "account_action_id:L account_id:L account_num:S utility_code:S tran_code:S response_code:S "
        "change_code:S status:S file_type:S file_batch_id:L tran_ts:TS loaded_ts:TS "
        "effective_date:D request_tracking_num:S sub_tracking_num:S reason:S change_value:S "
        "request_action_id:L to_email:S meter_num:S peak_demand:MEASURE bill_cycle:I"),
    "account_status_log": _schema(
        "account_status_log_id:L account_id:L status:S logged_ts:TS logged_by:S"),
    "banks": _schema(
        "bank_id:L cust_id:L csr_id:L bank_type:S status:S bank_account:S bank_account_name:S "
        "bank_reg_key:S bank_account_key:S bank_authorization_key:S document_key:S "
        "validated_flag:B error:S status_ts:TS"),
    "bank_contract": _schema(
        "bank_contract_id:L cust_id:L signatory_contact_id:L contract_id:L bank_id:L status:S "
        "bank_type:S sync_status:S signed_date:D start_date:D end_date:D inserted_date:TS "
        "updated_date:TS document_key:S signatory_email:S signatory_name:S "
        "signatory_personal_tax_num:S bank_account_name:S bank_account:S "
        "bank_authorization_key:S bank_reg_key:S error:S"),
    "account_bank_contract": _schema(
        "account_bank_contract_id:L account_id:L bank_contract_id:L start_date:D end_date:D "
        "active_flag:B"),
    "account_invoice": _schema(
        "account_invoice_id:L cust_id:L account_id:L invoice_num:S invoice_date:D "
        "total_amount:MONEY due_date:D override_due_date:D payment_status:S "
        "certified_receipt_date:D inserted_ts:TS"),
    "payment_lines": _schema(
        "account_payment_id:L cust_payment_id:L cust_id:L account_id:L account_invoice_id:L "
        "payment_amount:MONEY payment_type:S payment_status:S payment_ts:TS settlement_date:D "
        "tran_num:S bank_transaction_id:L inserted_by:S"),
    "contracts": _schema(
        "contract_id:L status:S document_key:S contract_email:S signatory_ord_contact_id:L signed_date:D "
        "start_date:D end_date:D proposed_flow_date:D commodity:S facility:S account_num:S "
        "bank_account:S personal_tax_num:S business_tax_num:S bank_change_flag:B "
        "account_change_flag:B inserted_ts:TS"),
    "letters": _schema(
        "letter_id:L queue:S parent_letter_id:L ord_cust_id:L cust_facility:S ord_account_id:L "
        "contract_id:L cust_id:L bank_contract_id:L template_code:S template_url:S "
        "create_pdf_flag:B language_code:S web_reg_key:S status:S document_key:S inserted_ts:TS "
        "sent_ts:TS"),
    "letter_results": _schema(
        "letter_result_id:L queue:S letter_id:L document_key:S error:S result_ts:TS"),
    "market_settings": _schema(
        "setting_id:L esco_code:S utility_code:S market:S commodity:S active_flag:B "
        "create_enroll_flag:B create_drop_flag:B create_history_flag:B create_change_flag:B "
        "create_rescind_flag:B create_reinstate_ack_flag:B interval_flag:B "
        "daily_request_cap_flag:B sub_tracking_flag:B enrollment_resi_wait_days:I "
        "enrollment_comm_wait_days:I no_enroll_start_day:I no_enroll_end_day:I "
        "response_delay_days:I delay_weekdays_flag:B peak_demand_threshold:MEASURE"),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(snapshot_dir: str, name: str) -> str:
    return f"{snapshot_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    """Read one domain table of a snapshot folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(snapshot_dir, name))


class Tables:
    """Lazy accessor for the tables of one snapshot folder: ``Tables(spark, d).accounts``."""

    def __init__(self, spark: SparkSession, snapshot_dir: str):
        self.spark = spark
        self.snapshot_dir = snapshot_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.snapshot_dir, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
