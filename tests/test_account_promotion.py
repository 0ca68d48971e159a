"""Ready orders against the accounts they meet; all rows are made up for the test."""

import datetime as dt

import pytest

from gridbook.operators.promotion import PartyTables, account_green_upgrade, account_promotion_run
from gridbook.plans import promotion
from gridbook.sources import Tables
from tests.tables import make

DAY = dt.date(2024, 6, 1)
# Account status, sale type, hold type, and what the order leads to: outcome, account status, order status.
CASES = [
    (None, "NEW_SALE", None, "CREATE", "SENT_ESCO", "SENT_ESCO"),
    (None, "GREEN_NEW", "CREDIT", "CREATE", "HOLD", "SENT_ESCO"),
    (None, "GREEN_UPGRADE", None, "REVIEW", None, "REVIEW_NEW"),
    ("ENROLL_REJECTED", "NEW_SALE", None, "RESUBMIT", "RESENT_ESCO", "SENT_ESCO"),
    ("ENROLL_REJECTED", "GREEN_UPGRADE", None, "REVIEW", None, "REVIEW_NEW"),
    ("ACTIVE", "GREEN_UPGRADE", None, "UPGRADE", None, "SENT_ESCO"),
    ("ACTIVE", "RETENTION", None, "RETAIN", None, "SENT_ESCO"),
    ("ENROLL_SENT", "NEW_SALE", None, "DUPLICATE", None, "DUPLICATE_NEW"),
    ("CANCELLED", "GREEN_UPGRADE", None, "REVIEW", None, "REVIEW_NEW"),
    ("CANCELLED", "WINBACK", None, "WINBACK", "REINSTATEMENT_ESCO", "SENT_ESCO"),
    ("CANCELLED", "WINBACK", "CREDIT", "WINBACK", "HOLD", "SENT_ESCO"),
    ("CANCELLED", "RETENTION", None, "RETAIN", "REINSTATEMENT_PENDING", "SENT_ESCO"),
    ("CANCELLED", "RESALE", None, "RESELL", "SENT_ESCO", "SENT_ESCO"),
    ("HOLD", "NEW_SALE", None, "REVIEW", None, "REVIEW_NEW"),
]


@pytest.fixture(scope="module")
def promoted(spark):
    key = {"utility_code": "U1", "esco_code": "E1", "commodity": "GAS", "facility": "RESI"}
    orders = [key | {"ord_account_id": i, "ord_cust_id": i, "account_num": f"A{i}", "status": "SEND_ESCO", "sale_type": sale, "hold_type": hold,
                     "signup_date": DAY, "verif_ts": dt.datetime(2024, 6, 2), "bank_type": "SEPA_DD", "bank_account": f"B{i}"}
              for i, (_, sale, hold, *_) in enumerate(CASES)]
    orders += [orders[0] | {"ord_account_id": 50, "ord_cust_id": 50, "account_num": "A50"},
               orders[0] | {"ord_account_id": 51, "ord_cust_id": 51, "account_num": "A51"}]
    accounts = [key | {"account_id": 100 + i, "cust_id": 200 + i, "account_num": f"A{i}", "status": status, "need_rate_change_flag": False}
                for i, (status, *_) in enumerate(CASES) if status]
    parties = PartyTables(
        make(spark, "ord_customers", [{"ord_cust_id": i, "cust_id": 200 + i} for i in range(len(CASES))] + [{"ord_cust_id": 50}, {"ord_cust_id": 51, "cust_id": 251}]),
        make(spark, "ord_contacts", [{"ord_contact_id": i, "ord_cust_id": i, "contact_type": "WL"} for i in [*range(len(CASES)), 50]]),
        spark.createDataFrame([], "contract_id bigint, signatory_ord_contact_id bigint"),
        make(spark, "bank_contract", [{"bank_contract_id": 7, "cust_id": 201, "bank_account": "B1", "status": "ACTIVE"}]))
    return account_promotion_run(make(spark, "ord_accounts", orders), make(spark, "accounts", accounts), parties)


def test_each_order_has_its_outcome(promoted):
    got = {r.ord_account_id: r for r in promoted.orders.collect()}
    assert [(got[i].outcome, got[i].new_account_status, got[i].new_order_status) for i in range(len(CASES))] == [c[3:] for c in CASES]
    assert (got[50].errors, got[51].errors) == (["NO_CUSTOMER"], ["NO_SIGNATORY"])


def test_accounts_links_and_mandates_after_the_run(promoted):
    accounts = {r.account_num: r for r in promoted.accounts.collect()}
    assert (accounts["A0"].cust_id, accounts["A0"].facility, accounts["A0"].status) == (200, "RESI", "SENT_ESCO")
    assert accounts["A1"].green_rate_code == "GREEN_GAS"
    assert (accounts["A5"].green_rate_code, accounts["A5"].need_rate_change_flag, accounts["A5"].status) == ("GREEN_GAS", True, "ACTIVE")
    assert (accounts["A9"].status, accounts["A9"].verif_date) == ("REINSTATEMENT_ESCO", dt.date(2024, 6, 2))
    assert [(r.account_id, r.bank_contract_id) for r in promoted.links.collect()] == [(accounts["A1"].account_id, 7)]
    assert {r.cust_id for r in promoted.mandates.collect()} == {200, 203, 206, 209, 210, 211, 212}


def test_written_tables(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.01"
    promotion.write_account_promotion_run(spark, source, str(tmp_path))
    outcomes = {r.outcome: r["count"] for r in spark.read.parquet(f"{tmp_path}/order_outcomes.parquet").groupBy("outcome").count().collect()}
    assert {"CREATE", "REVIEW", "DUPLICATE"} <= set(outcomes)
    after = spark.read.parquet(f"{tmp_path}/accounts.parquet")
    assert after.where("cust_id is null or facility is null").count() == 0
    assert after.count() == after.select("account_id").distinct().count() > Tables(spark, source).accounts.count()


def test_upgrade_sold_with_the_order_that_creates_its_account(spark):
    key = {"utility_code": "U1", "esco_code": "E1", "commodity": "GAS", "facility": "RESI", "account_num": "A1", "status": "SEND_ESCO"}
    orders = make(spark, "ord_accounts", [key | {"ord_account_id": 1, "ord_cust_id": 7, "sale_type": "NEW_SALE"},
                                          key | {"ord_account_id": 2, "ord_cust_id": 7, "sale_type": "GREEN_UPGRADE"}])
    accounts = make(spark, "accounts", [])
    parties = PartyTables(make(spark, "ord_customers", [{"ord_cust_id": 7, "cust_id": 70}]),
                          make(spark, "ord_contacts", [{"ord_contact_id": 3, "ord_cust_id": 7, "contact_type": "WL"}]),
                          make(spark, "contracts", []), make(spark, "bank_contract", []))
    run = account_promotion_run(orders, accounts, parties)
    created, = run.accounts.collect()
    assert (created.green_rate_code, created.need_rate_change_flag) == ("GREEN_GAS", True)
    assert {r.ord_account_id: (r.outcome, r.account_id) for r in run.orders.collect()} == {1: ("CREATE", created.account_id), 2: ("UPGRADE", created.account_id)}
    upgraded, = account_green_upgrade(orders, accounts, parties).collect()
    assert (upgraded.ord_account_id, upgraded.green_rate_code, upgraded.new_account) == (2, "GREEN_GAS", True)
