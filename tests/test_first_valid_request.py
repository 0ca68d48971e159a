"""A refused request does not keep a later, valid one from being accepted.  All rows are made up for the test."""

import datetime as dt

from gridbook.operators.mandate_requests import mandate_apply_results, mandate_link_requests
from gridbook.operators.payments import payment_post
from tests.tables import make


def test_payment_numbers(spark):
    day = dt.datetime(2024, 3, 1)
    rows = [(1, 5, "T1", -1), (2, 5, "T1", 10), (3, 5, "T1", 10), (4, 5, "OLD", 10), (5, 5, None, 10), (6, 5, None, 10), (7, 9, "T2", 10), (8, 5, "T2", 10)]
    requests = spark.createDataFrame(
        [(i, cust, "WRITE_OFF", amount, num, day, None, "SYSTEM") for i, cust, num, amount in rows],
        "request_id long, cust_id long, payment_type string, amount int, tran_num string, payment_ts timestamp_ntz, settlement_date date, inserted_by string")
    out = payment_post(requests, spark.createDataFrame([(5,)], "cust_id long"), make(spark, "payment_lines", [{"tran_num": "OLD"}, {"tran_num": "OLD"}, {}]),
                       make(spark, "bank_contract", []), make(spark, "account_invoice", []))
    assert {r.request_id: list(r.errors) for r in out.results.collect()} == {
        1: ["AMOUNT_NOT_POSITIVE"], 2: [], 3: ["TRAN_NUM_USED"], 4: ["TRAN_NUM_USED"], 5: [], 6: [], 7: ["UNKNOWN_CUSTOMER"], 8: []}


def test_provider_answers(spark):
    mandates = make(spark, "bank_contract", [{"bank_contract_id": i, "bank_id": i, "status": "ACTIVE"} for i in (1, 2)])
    answers = spark.createDataFrame([(1, 1, None, "down"), (2, 1, "K1", None), (3, 1, "K2", None), (4, 2, None, "down"), (5, 2, None, "closed")],
                                    "result_id long, bank_contract_id long, bank_authorization_key string, error_message string")
    out = mandate_apply_results(answers, mandates, make(spark, "banks", [{"bank_id": 1, "status": "NEW"}, {"bank_id": 2, "status": "NEW"}]))
    assert {r.result_id: r.outcome for r in out.results.collect()} == {
        1: "ERROR_STORED", 2: "AUTHORISED", 3: "REJECTED", 4: "ERROR_STORED", 5: "ERROR_STORED"}
    stored = {r.bank_contract_id: (r.bank_authorization_key, r.error) for r in out.mandates.collect()}
    assert stored[1] == ("K1", None) and stored[2][0] is None and stored[2][1].startswith("closed")


def test_links(spark):
    mandates = make(spark, "bank_contract", [{"bank_contract_id": 1, "status": "INACTIVE"}, {"bank_contract_id": 2, "status": "ACTIVE"}])
    requests = spark.createDataFrame([(1, 7, 1), (2, 7, 2), (3, 7, 2)], "request_id long, account_id long, bank_contract_id long")
    out = mandate_link_requests(requests, make(spark, "account_bank_contract", []), mandates)
    assert {r.request_id: list(r.errors) for r in out.results.collect()} == {1: ["MANDATE_ENDED"], 2: [], 3: ["ACCOUNT_ALREADY_REQUESTED"]}
