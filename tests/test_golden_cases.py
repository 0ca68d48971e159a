"""Hand-worked cases for the money, order, request and lifecycle rules.

All names, numbers and e-mails below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from gridbook.operators import lifecycle as L
from gridbook.operators import orders as O
from gridbook.operators import payments as P
from gridbook.operators import promotion as PR
from gridbook.operators import replay as RP
from tests.tables import make

AS_OF = dt.datetime(1998, 6, 5, 12, 0)
d = dt.date


def test_overdue_balance_nets_paid_payments(spark):
    inv = make(spark, "account_invoice", [
        {"account_invoice_id": 1, "cust_id": 7, "account_id": 70, "total_amount": D("100.00"), "due_date": d(1998, 6, 1)},
        {"account_invoice_id": 2, "cust_id": 7, "account_id": 70, "total_amount": D("50.00"), "due_date": d(1998, 6, 1)},
    ])
    pay = make(spark, "payment_lines", [
        {"account_payment_id": 1, "cust_payment_id": 1, "cust_id": 7, "account_id": 70, "account_invoice_id": 1,
         "payment_amount": D("30.00"), "payment_status": "PAID"},
        {"account_payment_id": 2, "cust_payment_id": 2, "cust_id": 7, "account_id": 70, "account_invoice_id": 1,
         "payment_amount": D("20.00"), "payment_status": "PENDING"},
        {"account_payment_id": 3, "cust_payment_id": 3, "cust_id": 7, "account_id": 70, "account_invoice_id": 2,
         "payment_amount": D("60.00"), "payment_status": "PAID"},
    ])
    rows = P.overdue_balance(inv, pay, AS_OF).collect()
    assert [(r.cust_id, r.balance) for r in rows] == [(7, D("60.00"))]


def _due(spark, amounts):
    return spark.createDataFrame(
        [(i + 1, 9, 90, 1, 1, D(a)) for i, a in enumerate(amounts)],
        "account_invoice_id bigint, cust_id bigint, account_id bigint, bank_id bigint, bank_contract_id bigint, open_amount decimal(18,2)")


def _credits(spark, amounts):
    return spark.createDataFrame(
        [(100 + i, 100 + i, 9, 90, D(a)) for i, a in enumerate(amounts)],
        "account_payment_id bigint, cust_payment_id bigint, cust_id bigint, account_id bigint, payment_amount decimal(18,2)")


def test_credit_allocation_splits_smallest_credit_first(spark):
    got = sorted((r.account_invoice_id, r.account_payment_id, r.allocated)
                 for r in P.allocate_credits(_due(spark, ["100.00", "50.00"]), _credits(spark, ["90.00", "30.00"])).collect())
    # credits sorted by amount: 30 (id 101) then 90 (id 100)
    assert got == [(1, 100, D("70.00")), (1, 101, D("30.00")), (2, 100, D("20.00"))]


def test_credit_allocation_stops_when_invoice_is_paid(spark):
    got = [(r.account_invoice_id, r.account_payment_id, r.allocated)
           for r in P.allocate_credits(_due(spark, ["30.00"]), _credits(spark, ["30.00", "40.00"])).collect()]
    assert got == [(1, 100, D("30.00"))]


def test_credit_allocation_matches_greedy_loop(spark):
    import random

    rng = random.Random(7)
    inv_rows, cr_rows, expected = [], [], {}
    for acc in range(1, 40):
        invs = [(acc * 100 + i, D(rng.randint(1, 5000)) / 100) for i in range(rng.randint(1, 5))]
        crs = [(acc * 1000 + j, D(rng.randint(1, 5000)) / 100) for j in range(rng.randint(0, 5))]
        inv_rows += [(i, acc, acc, 1, 1, a) for i, a in invs]
        cr_rows += [(j, j, acc, acc, a) for j, a in crs]
        left = dict(invs)
        for j, a in sorted(crs, key=lambda x: (x[1], x[0])):
            for i, _ in invs:
                if a <= 0:
                    break
                take = min(a, left[i])
                if take > 0:
                    expected[(i, j)] = take
                    left[i] -= take
                    a -= take
    due = spark.createDataFrame(inv_rows, "account_invoice_id bigint, cust_id bigint, account_id bigint, bank_id bigint, "
                                          "bank_contract_id bigint, open_amount decimal(18,2)")
    cr = spark.createDataFrame(cr_rows, "account_payment_id bigint, cust_payment_id bigint, cust_id bigint, "
                                        "account_id bigint, payment_amount decimal(18,2)")
    got = {(r.account_invoice_id, r.account_payment_id): r.allocated for r in P.allocate_credits(due, cr).collect()}
    assert got == expected


def test_order_batch_duplicates_keeps_highest(spark):
    rows = [{"ord_account_id": i, "ord_cust_id": 1, "utility_code": "U", "esco_code": "E", "commodity": "GAS",
             "account_num": "A1  " if i == 2 else "A1", "status": "NEW", "sale_type": "NEW_SALE"} for i in (1, 2, 3)]
    rows.append(dict(rows[0]))  # a verbatim repeat of order 1
    got = sorted((r.ord_account_id, r.kept_ord_account_id) for r in O.order_batch_duplicates(make(spark, "ord_accounts", rows)).collect())
    assert got == [(1, 3), (2, 3)]


def test_order_validate_gas_duplicate_without_meter_goes_to_review(spark):
    rows = [{"ord_account_id": i, "ord_cust_id": 1, "utility_code": "U", "esco_code": "E", "commodity": "GAS",
             "account_num": "A1", "status": "NEW", "sale_type": "NEW_SALE", "gas_use_type": "HEAT"} for i in (1, 2)]
    orders = make(spark, "ord_accounts", rows)
    accounts = make(spark, "accounts", [])
    settings = make(spark, "market_settings", [])
    got = {r.ord_account_id: (r.new_status, r.errors) for r in O.order_validate(orders, accounts, settings).orders.collect()}
    assert got[1] == ("REVIEW", ["MISSING_METER_NUM", "DUPLICATE_ORDER"])
    assert got[2] == ("REVIEW", ["MISSING_METER_NUM"])


def _settings(spark, **kw):
    base = {"setting_id": 1, "esco_code": "E", "utility_code": "U", "market": "NY", "commodity": "ELEC", "active_flag": True,
            "create_enroll_flag": True, "create_drop_flag": True, "create_rescind_flag": True,
            "enrollment_resi_wait_days": 1}
    rows = []
    for commodity in ("ELEC", "GAS"):
        r = dict(base, **kw)
        r["commodity"] = commodity
        r["setting_id"] = len(rows) + 1
        rows.append(r)
    return make(spark, "market_settings", rows)


def _enroll_inputs(spark):
    accounts = make(spark, "accounts", [{"account_id": 1, "cust_id": 1, "utility_code": "U", "esco_code": "E",
                                         "commodity": "ELEC", "account_num": "N1", "facility": "RESI",
                                         "status": "SENT_ESCO", "verif_date": d(2025, 1, 3)}])  # a Friday
    links = make(spark, "account_bank_contract", [{"account_bank_contract_id": 1, "account_id": 1, "bank_contract_id": 5,
                                                   "start_date": d(2024, 1, 1), "active_flag": True}])
    mandates = make(spark, "bank_contract", [{"bank_contract_id": 5, "cust_id": 1, "bank_id": 8, "status": "ACTIVE",
                                              "start_date": d(2024, 1, 1)}])
    banks = make(spark, "banks", [{"bank_id": 8, "status": "ACTIVE"}])
    return accounts, links, mandates, banks


def _action(i, account_id, code, **kw):
    base = {"account_action_id": i, "account_id": account_id, "account_num": "N1", "tran_code": code, "status": "LOADED",
            "file_type": "FROM_UTILITY", "file_batch_id": 1, "tran_ts": dt.datetime(2024, 2, 1), "loaded_ts": dt.datetime(2024, 2, 1)}
    base.update(kw)
    return base


def test_replay_enrolment_then_drop_clamps_end_to_start(spark):
    accounts = make(spark, "accounts", [{"account_id": 1, "cust_id": 1, "utility_code": "U", "esco_code": "E",
                                         "commodity": "ELEC", "account_num": "N1", "status": "ENROLL_SENT"}])
    actions = make(spark, "account_actions", [
        _action(1, 1, "ENROLL_RSP", response_code="A", effective_date=d(2024, 3, 1)),
        _action(2, 1, "DROP_REQ", effective_date=d(2024, 2, 1)),
    ])
    final = RP.action_replay(actions, accounts).collect()[0]
    assert (final.status, final.start_date, final.end_date) == ("CANCELLED", d(2024, 3, 1), d(2024, 3, 1))


def test_replay_single_messages_agree_with_handlers(spark, data_root):
    from gridbook.sources import Tables

    t = Tables(spark, f"{data_root}/sf0.01")
    steps = RP.replay_steps(t.account_actions, t.accounts)
    single = steps.groupBy("account_id").count().where("count = 1").select("account_id")
    steps = steps.join(single, "account_id", "left_semi")
    for handler, cols in [(L.action_enroll_response, ["new_status", "start_date", "end_date", "outcome"]),
                          (L.action_drop_request, ["new_status", "end_date", "outcome"]),
                          (L.action_reinstate, ["new_status", "end_date", "outcome"]),
                          (L.action_suspend, ["suspension_status", "suspension_date", "outcome"])]:
        h = handler(t.account_actions, t.accounts)
        s = steps.withColumnRenamed("status", "new_status")
        j = h.join(s, "account_action_id").select(*[h[c] for c in cols], *[s[c].alias(f"r_{c}") for c in cols])
        mismatches = [r for r in j.collect() if tuple(r[c] for c in cols) != tuple(r[f"r_{c}"] for c in cols)]
        assert not mismatches, (handler.__name__, mismatches[:3])


def test_contact_merge_nulls_compare_equal(spark):
    custs = make(spark, "ord_customers", [{"ord_cust_id": 1, "cust_id": 50}, {"ord_cust_id": 2, "cust_id": 50}])
    contacts = make(spark, "ord_contacts", [
        {"ord_contact_id": 1, "ord_cust_id": 1, "first_name": "Ada", "last_name": "Rossi", "processed_ts": dt.datetime(2024, 1, 1)},
        {"ord_contact_id": 2, "ord_cust_id": 2, "first_name": "Ada", "last_name": "Rossi"},
        {"ord_contact_id": 3, "ord_cust_id": 2, "first_name": "Bo", "last_name": "Neri"},
        {"ord_contact_id": 4, "ord_cust_id": 2, "first_name": "Bo", "last_name": "Neri"},
        {"ord_contact_id": 5, "ord_cust_id": 1, "first_name": "Bo", "last_name": "Neri", "contact_type": "WL"},
    ])
    r = PR.contact_merge(contacts, custs)
    got = sorted((x.ord_contact_id, x.contact_type) for x in r.appended.collect())
    # contact 2 equals the processed contact 1; contacts 3 and 4 belong to order customer 2,
    # while the lowest equal contact (3) sets the owner, so 5 of order customer 1 is not appended
    assert got == [(3, "OTHER"), (4, "OTHER")]
    assert r.stamped.count() == 4


def test_change_request_patch_parsing(spark):
    accounts = make(spark, "accounts", [{"account_id": 1, "cust_id": 1, "utility_code": "U", "esco_code": "E",
                                         "commodity": "ELEC", "account_num": "N1", "status": "ACTIVE"}])
    actions = make(spark, "account_actions", [
        _action(1, 1, "CHANGE_REQ", change_value="[start_date] = '2024-03-01', [meter_num] = 'M1'"),
        _action(2, 1, "CHANGE_REQ", change_value="[end_date] = '2024-09-08', [bogus_col] = 'x'"),
        _action(3, 1, "CHANGE_REQ", change_value="[start_date] = '2023-11-04"),
        _action(4, 1, "CHANGE_REQ", change_value="[cust_id] = 1000000000075"),
    ])
    got = sorted((r.account_action_id, r.column_name or "", r.new_value or "", r.valid, r.outcome)
                 for r in L.action_change_request(actions, accounts).collect())
    assert got == [
        (1, "meter_num", "M1", True, "PROCESSED"), (1, "start_date", "2024-03-01", True, "PROCESSED"),
        (2, "bogus_col", "x", False, "NEEDS_REVIEW"), (2, "end_date", "2024-09-08", True, "NEEDS_REVIEW"),
        (3, "", "", False, "NEEDS_REVIEW"),
        (4, "cust_id", "1000000000075", True, "PROCESSED"),
    ]
