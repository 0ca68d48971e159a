"""Hand-worked cases for dispatch, owner changes, certified e-mails, bank and mandate requests and letters.

All names, numbers, keys and e-mails below are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from gridbook.functions.running import running_extreme
from gridbook.operators import certified_mail as CM
from gridbook.operators import correspondence as C
from gridbook.operators import mandate_requests as MR
from gridbook.operators import orders as O
from gridbook.operators import ownership as OW
from tests.tables import make

AS_OF = dt.datetime(1998, 6, 5, 12, 0)
d = dt.date
ts = dt.datetime


def _settings(spark, capped=True, interval=True):
    return make(spark, "market_settings", [
        {"setting_id": 1, "esco_code": "E", "utility_code": "U", "commodity": "ELEC", "active_flag": True,
         "daily_request_cap_flag": capped, "interval_flag": interval, "sub_tracking_flag": False},
        {"setting_id": 2, "esco_code": "E", "utility_code": "SUB", "commodity": "ELEC", "active_flag": True,
         "daily_request_cap_flag": False, "interval_flag": False, "sub_tracking_flag": True},
    ])


def _accounts(spark):
    return make(spark, "accounts", [
        {"account_id": a, "cust_id": 100 + a, "utility_code": "U", "esco_code": "E", "commodity": "ELEC",
         "account_num": f"N{a}", "status": "SENT_ESCO", "start_date": d(1997, 1, 1)} for a in (1, 2, 3)
    ] + [{"account_id": 4, "cust_id": 104, "utility_code": "SUB", "esco_code": "E", "commodity": "ELEC",
          "account_num": "N4", "status": "ACTIVE", "start_date": d(1997, 1, 1)}])


def test_running_extreme_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(k, i, rng.choice([None, rng.randint(0, 50)])) for k in range(3) for i in rng.sample(range(1000), 60)]
    df = spark.createDataFrame(rows, "k long, i long, v long")
    for kind, following in (("max", False), ("min", True), ("max", True), ("min", False)):
        got = {(r.k, r.i): r.out for r in running_extreme(df, "k", "i", F.col("v"), "out", kind, following, bucket_width=16)
               .collect()}
        agg = max if kind == "max" else min
        for k, i, _ in rows:
            vals = [v for kk, ii, v in rows if kk == k and (ii > i if following else ii < i) and v is not None]
            assert got[(k, i)] == (agg(vals) if vals else None), (kind, following, k, i)


def _owner_msgs(spark, msgs):
    return make(spark, "account_actions", [
        {"account_action_id": i, "account_id": a, "tran_code": "CHANGE_REQ", "change_code": code, "status": "LOADED",
         "file_type": "FROM_UTILITY", "effective_date": eff, "change_value": value}
        for i, a, code, eff, value in msgs])


def test_owner_transfer_sequence(spark):
    msgs = _owner_msgs(spark, [
        (10, 1, "CUST_ID_SPLIT", d(1998, 1, 1), "[cust_id] = 500"),
        (11, 1, "CUST_ID_MERGE", d(1997, 12, 1), "[cust_id] = 600"),   # not after the last start
        (12, 1, "CUST_ID_MERGE", d(1998, 3, 1), "[cust_id] = '600'"),
        (13, 1, "CUST_ID_SPLIT", d(1998, 4, 1), "[meter_num] = 'M1'"),  # no new owner
        (14, 2, "CUST_ID_SPLIT", None, "[cust_id] = 700"),               # no date
        (15, 2, "CUST_ID_SPLIT", d(1996, 1, 1), "[cust_id] = 700"),      # before the history start
    ])
    out = OW.action_owner_transfer(msgs, _accounts(spark))
    got = {r.account_action_id: (r.outcome, r.error, r.source_cust_id, r.new_owner_end_date) for r in out.outcomes.collect()}
    assert got[10] == ("PROCESSED", None, 101, d(1998, 2, 28))
    assert got[11][:2] == ("NEEDS_REVIEW", "OWNER_OVERLAP")
    assert got[12] == ("PROCESSED", None, 500, None)
    assert got[13][:2] == ("NEEDS_REVIEW", "NO_TARGET_CUST")
    assert got[14][:2] == ("NEEDS_REVIEW", "NO_EFFECTIVE_DATE")
    assert got[15][:2] == ("NEEDS_REVIEW", "OWNER_OVERLAP")
    hist = sorted((r.change, r.cust_id, r.start_date, r.end_date) for r in out.history.collect())
    assert hist == [("CLOSED", 101, d(1997, 1, 1), d(1997, 12, 31)),
                    ("OPENED", 500, d(1998, 1, 1), d(1998, 2, 28)), ("OPENED", 600, d(1998, 3, 1), None)]
    assert [(r.source_cust_id, r.target_cust_id) for r in out.merges.collect()] == [(500, 600)]
    assert [(r.account_id, r.old_cust_id, r.new_cust_id) for r in out.accounts.collect()] == [(1, 101, 600)]


def test_certified_email_set_bounce_and_revoke(spark):
    rows = [
        # Request 20 on account 1 to two recipients about invoice 900; request 30 on account 4 (sub-tracking market).
        {"account_action_id": 20, "account_id": 1, "tran_code": "CERT_EMAIL_REQ", "file_type": "TO_UTILITY",
         "status": "PROCESSED", "request_tracking_num": "T1", "to_email": "a@x.example, B@x.example"},
        {"account_action_id": 21, "account_id": 1, "tran_code": "CERT_EMAIL_RSP", "file_type": "FROM_UTILITY",
         "status": "LOADED", "response_code": "A", "request_tracking_num": "T1", "tran_ts": ts(1998, 6, 1, 9)},
        {"account_action_id": 22, "account_id": 1, "tran_code": "CERT_EMAIL_RSP", "file_type": "FROM_UTILITY",
         "status": "LOADED", "response_code": "R", "request_tracking_num": "T1", "to_email": "a@x.example",
         "tran_ts": ts(1998, 6, 2, 9)},
        {"account_action_id": 23, "account_id": 1, "tran_code": "CERT_EMAIL_RSP", "file_type": "FROM_UTILITY",
         "status": "LOADED", "response_code": "R", "request_tracking_num": "T1", "to_email": "b@x.example",
         "tran_ts": ts(1998, 6, 3, 9)},
        {"account_action_id": 30, "account_id": 4, "tran_code": "CERT_EMAIL_REQ", "file_type": "TO_UTILITY",
         "status": "PROCESSED", "sub_tracking_num": "S1", "to_email": "c@x.example"},
        {"account_action_id": 31, "account_id": 4, "tran_code": "CERT_EMAIL_RSP", "file_type": "FROM_UTILITY",
         "status": "LOADED", "response_code": "A", "sub_tracking_num": "S1", "request_action_id": 99,
         "tran_ts": ts(1998, 6, 1, 9)},
        {"account_action_id": 32, "account_id": 4, "tran_code": "CERT_EMAIL_RSP", "file_type": "FROM_UTILITY",
         "status": "LOADED", "response_code": "A", "sub_tracking_num": "30", "tran_ts": ts(1998, 6, 4, 9)},
    ]
    actions = make(spark, "account_actions", rows)
    invoices = make(spark, "account_invoice", [{"account_invoice_id": 900, "account_id": 1},
                                               {"account_invoice_id": 901, "account_id": 4}])
    links = spark.createDataFrame([(20, 900), (30, 901)], "account_action_id long, account_invoice_id long")
    out = CM.action_certified_email(actions, _accounts(spark), _settings(spark), links, invoices)
    o = {r.account_action_id: (r.kind, r.outcome, r.error) for r in out.outcomes.collect()}
    assert o[21] == ("SET", "PROCESSED", None)
    assert o[22] == (None, "PROCESSED", None)          # one of two recipients bounced
    assert o[23] == ("REVOKE", "PROCESSED", None)      # now both have bounced, within the window
    assert o[31] == (None, "NEEDS_REVIEW", "REQUEST_LINKS_DISAGREE")
    assert o[32] == ("SET", "PROCESSED", None)          # the sub number names the request id
    inv = {r.account_invoice_id: (r.old_receipt_date, r.new_receipt_date) for r in out.invoices.collect()}
    assert inv == {901: (None, d(1998, 6, 4))}          # 900 was set and revoked again


def test_bank_register_reuse_create_and_reject(spark):
    banks = make(spark, "banks", [
        {"bank_id": 5, "cust_id": 1, "bank_account": "IT00A1", "bank_type": "SEPA_DD", "status": "ACTIVE"},
        {"bank_id": 6, "csr_id": 8, "bank_account": "IT00R8", "bank_type": "SEPA_DD", "status": "ACTIVE"},
    ])
    reqs = spark.createDataFrame([
        (1, 1, None, "SEPA_DD", "IT00A1", "Ann"),
        (2, 1, None, "SEPA_DD", "IT00A2", "Ann"),
        (3, 1, None, "SEPA_DD", "IT00A2", "Ann"),
        (4, 1, 8, "SEPA_DD", "IT00A3", "Ann"),
        (5, 1, None, "SEPA_DD", "IT00OWN", "Ann"),
        (6, None, 8, "SEPA_DD", "IT00OWN", "Rep"),
        (7, 1, None, "CHEQUE", "IT00A4", " "),
    ], "request_id long, cust_id long, csr_id long, bank_type string, bank_account string, bank_account_name string")
    out = MR.bank_register(reqs, banks, ["IT00OWN"])
    got = {r.request_id: (r.outcome, r.bank_id, list(r.errors)) for r in out.results.collect()}
    assert got[1] == ("REUSED", 5, [])
    assert got[2] == ("CREATED", 7, []) and got[3] == ("CREATED", 7, [])
    assert got[4] == ("REJECTED", None, ["OWNER_NOT_CUSTOMER_XOR_REP"])
    assert got[5] == ("REJECTED", None, ["ACCOUNT_BLOCKED_FOR_CUSTOMERS"])
    assert got[6][0] == "CREATED"                       # reps may use the retailer's accounts
    assert got[7] == ("REJECTED", None, ["UNKNOWN_BANK_TYPE", "NO_ACCOUNT_NAME"])
    assert sorted(r.bank_id for r in out.new_banks.collect()) == [7, 8]


def test_mandate_sign_and_provider_results(spark):
    mandates = make(spark, "bank_contract", [
        {"bank_contract_id": 1, "cust_id": 1, "status": "PENDING", "document_key": "K1", "bank_id": 5},
        {"bank_contract_id": 2, "cust_id": 1, "status": "ACTIVE", "document_key": "K2", "bank_id": 5,
         "signed_date": d(1998, 1, 1)},
        {"bank_contract_id": 3, "cust_id": 2, "status": "ACTIVE", "bank_id": 6},
    ])
    sigs = spark.createDataFrame([(1, "K1", d(1998, 6, 1)), (2, "K1", d(1998, 6, 2)), (3, "K2", d(1998, 6, 1)),
                                  (4, "", d(1998, 6, 1)), (5, "K9", None)],
                                 "signature_id long, document_key string, signed_date date")
    s = {r.signature_id: (r.outcome, list(r.errors)) for r in MR.mandate_sign(sigs, mandates).results.collect()}
    assert s[1] == ("SIGNED", [])
    assert s[2] == ("REJECTED", ["ALREADY_SIGNED"])
    assert s[3] == ("REJECTED", ["ALREADY_SIGNED"])
    assert s[4] == ("REJECTED", ["NO_DOCUMENT_KEY"])
    assert s[5] == ("REJECTED", ["UNKNOWN_DOCUMENT_KEY", "NO_SIGNED_DATE"])
    banks = make(spark, "banks", [{"bank_id": 5, "status": "ACTIVE"}, {"bank_id": 6, "status": "NEW"}])
    answers = spark.createDataFrame([(1, 3, "ACC6", "AUTH6", None), (2, 3, "ACC6", "AUTH7", None),
                                     (3, 2, None, None, "BAD_IBAN: rejected"), (4, 1, "A", "B", None)],
                                    "result_id long, bank_contract_id long, bank_account_key string, "
                                    "bank_authorization_key string, error_message string")
    p = MR.mandate_apply_results(answers, mandates, banks, AS_OF)
    o = {r.result_id: r.outcome for r in p.results.collect()}
    assert o == {1: "AUTHORISED", 2: "REJECTED", 3: "ERROR_STORED", 4: "ERROR_STORED"}
    assert [(r.bank_id, r.new_status) for r in p.banks.collect()] == [(6, "ACTIVE")]
    assert [(r.bank_id, r.tran_amount) for r in p.transactions.collect()] == [(6, D("0.01"))]


def test_prefix_lookup_longest_wins_and_rate_checks(spark):
    orders = spark.createDataFrame([(1, "U", "GAS", "12345678", None), (2, "U", "GAS", "129", None),
                                    (3, "U", "GAS", "99", "KEEP"), (4, None, "GAS", "1234", None)],
                                   "ord_account_id long, utility_code string, commodity string, account_num string, "
                                   "sub_utility_code string")
    prefixes = spark.createDataFrame([("U", "GAS", "12", "SHORT"), ("U", "GAS", "1234", "LONG"), ("U", "ELEC", "12", "OTHER")],
                                     "utility_code string, commodity string, prefix string, sub_utility_code string")
    got = {r.ord_account_id: (r.sub_utility_code, r.filled) for r in O.intake_prefix_lookup(orders, prefixes).collect()}
    assert got == {1: ("LONG", True), 2: ("SHORT", True), 3: ("KEEP", False), 4: (None, False)}
    items = spark.createDataFrame([(7, 1, "RATE_CLASS_DUAL", None, D("1.0")), (7, 2, "RATE_CLASS_DUAL", "RC", None),
                                   (8, 3, "UTILITY_RATE", "RC", None)],
                                  "contract_id long, item_id long, bill_type string, rate_class string, rate decimal(18,6)")
    o = spark.createDataFrame([(1, 7), (2, 8), (3, None)], "ord_account_id long, contract_id long")
    assert sorted(tuple(r) for r in O.order_rate_checks(o, items).collect()) == [(1, "MISSING_RATE_CLASS"), (2, "MISSING_RATE")]


def test_outbox_batch(spark):
    templates = C.default_templates(spark)
    box = spark.createDataFrame([
        ("account_send", i, "BANK_MANDATE", "IT", "x@example.test", "Ann", None, f"N{i}", 40, f"f{i}.pdf")
        for i in range(1, 6)],
        "queue string, send_id long, template_code string, language_code string, to_email string, first_name string, "
        "last_name string, account_num string, tracking_id long, file_name string")
    limits = spark.createDataFrame([("SMTP", 2)], "email_provider string, throttle int")
    batch = C.outbox_batch(box, templates, "EMAIL", "SMTP", limits).collect()
    assert [r.send_id for r in batch] == [1, 2]
    assert batch[0].email_subject == "Mandato SEPA N1 - Ann "
    assert C.outbox_batch(box, templates, "TEXT").count() == 0
    assert C.outbox_batch(box, templates, "PDF", "UNKNOWN", limits, limit=3).count() == 3


def test_mandate_create_reuse_defaults_and_banks(spark):
    mandates = make(spark, "bank_contract", [
        {"bank_contract_id": 10, "cust_id": 1, "status": "ACTIVE", "document_key": "DK1", "bank_id": 5},
        {"bank_contract_id": 11, "cust_id": 1, "status": "NEW", "document_key": "DK2", "bank_id": 5},
    ])
    banks = make(spark, "banks", [{"bank_id": 5, "cust_id": 1, "bank_account": "IT00A1", "document_key": "OLD",
                                   "status": "ACTIVE"}])
    contacts = spark.createDataFrame([(70, "Ann", "Lee", "TAX1"), (71, "Bo", None, None)],
                                     "contact_id long, first_name string, last_name string, personal_tax_num string")
    custs = spark.createDataFrame([(1,), (2,)], "cust_id long")
    cols = ("request_id long, cust_id long, bank_type string, bank_account string, bank_account_name string, "
            "signatory_contact_id long, signatory_email string, document_key string, signed_date date")
    reqs = spark.createDataFrame([
        (1, 1, "SEPA_DD", "IT00A1", "Ann Lee", 70, "ann@x.example", "DK1", None),   # active mandate with this key
        (2, 1, "SEPA_DD", "IT00A1", "Ann Lee", 70, "ann@x.example", "DK2", None),   # key only on a NEW mandate
        (3, 2, "SEPA_DD", "IT00B2", "Bo", 70, "bo@x.example", "DK3", d(1998, 5, 1)),
        (4, 2, "SEPA_DD", "IT00B3", "Bo", 71, "bo@x.example", "DK4", None),          # contact has no tax number
        (5, 3, "SEPA_DD", "IT00C1", "Cy", 99, " ", None, None),                      # unknown customer and contact
    ], cols)
    out = MR.mandate_create(reqs, contacts, mandates, banks, custs, ["IT00OWN"], as_of=AS_OF)
    res = {r.request_id: (r.outcome, r.bank_contract_id, r.bank_id, list(r.errors)) for r in out.results.collect()}
    assert res[1] == ("REUSED", 10, 5, [])
    assert res[2] == ("CREATED", 12, 5, [])
    assert res[3] == ("CREATED", 13, 6, [])
    assert res[4] == ("REJECTED", None, None, ["NO_SIGNATORY_TAX_NUM"])
    assert res[5] == ("REJECTED", None, None, ["UNKNOWN_CUSTOMER", "NO_SIGNATORY_EMAIL", "UNKNOWN_CONTACT"])
    new = {r.bank_contract_id: (r.status, r.start_date, r.signatory_name, r.signatory_personal_tax_num)
           for r in out.new_mandates.collect()}
    assert new == {12: ("NEW", d(1998, 6, 5), "Ann Lee", "TAX1"), 13: ("NEW", d(1998, 5, 1), "Ann Lee", "TAX1")}
    assert [(r.bank_id, r.cust_id, r.bank_account) for r in out.new_banks.collect()] == [(6, 2, "IT00B2")]
    assert [(r.bank_id, r.new_status, r.document_key) for r in out.bank_changes.collect()] == [(5, "NEW", "DK2")]


def test_only_signed_contracts_activate_mandates(spark):
    contacts = spark.createDataFrame([(70, "Ann", "Lee", "TAX1")], "contact_id long, first_name string, last_name string, personal_tax_num string")
    reqs = spark.createDataFrame(
        [(i, 1, "SEPA_DD", f"IT00A{i}", "Ann Lee", 70, "ann@x.example", f"DK{i}") for i in (1, 2, 3)],
        "request_id long, cust_id long, bank_type string, bank_account string, bank_account_name string, signatory_contact_id long, "
        "signatory_email string, document_key string")
    supply = make(spark, "contracts", [{"contract_id": 5, "document_key": "DK1", "signed_date": d(1998, 5, 1)}, {"contract_id": 6, "document_key": "DK2"}])
    out = MR.mandate_create(reqs, contacts, make(spark, "bank_contract", []), make(spark, "banks", []), spark.createDataFrame([(1,)], "cust_id long"),
                            ["IT00OWN"], supply, as_of=AS_OF)
    new = {r.document_key: (r.contract_id, r.status, r.signed_date) for r in out.new_mandates.collect()}
    assert new == {"DK1": (5, "ACTIVE", d(1998, 5, 1)), "DK2": (6, "NEW", None), "DK3": (None, "NEW", None)}
