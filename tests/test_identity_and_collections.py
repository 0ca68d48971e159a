"""Identity groups against a plain union of sets, and the written outputs of a collection run."""

from collections import defaultdict

import pytest

from gridbook.plans import billing, promotion
from gridbook.sources import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_groups(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    customers = {r.ord_cust_id: r for r in t.ord_customers.collect()}
    holders = defaultdict(set)
    for i, r in customers.items():
        for c in ("cust_id", "cust_num", "personal_tax_num", "business_tax_num"):
            holders[c, str(r[c] if r[c] is not None else "").strip(" ").lower()].add(i)
    for r in t.ord_contacts.collect():
        if r.ord_cust_id in customers:
            for email in (r.email1, r.email2):
                holders["email", (email or "").strip(" ").lower()].add(r.ord_cust_id)
    group = {i: {i} for i in customers}
    for (_, value), ids in holders.items():
        if value:
            merged = set().union(*(group[i] for i in ids))
            for i in merged:
                group[i] = merged
    expected = {i: (min(g), len(g), len({customers[j].cust_id for j in g} - {None})) for i, g in group.items()}
    rows = promotion.customer_identity_groups(spark, f"{data_root}/{folder}").collect()
    assert {r.ord_cust_id: (r.group_id, r.group_size, r.master_count) for r in rows} == expected and len(rows) == len(expected)


def test_written_collections(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    billing.write_collections_run(spark, folder, str(tmp_path))
    requests, actions, links = (spark.read.parquet(f"{tmp_path}/{n}.parquet").collect() for n in ("requests", "actions", "links"))
    last = Tables(spark, folder).account_actions.agg({"account_action_id": "max"}).first()[0]
    assert sorted(r.account_action_id for r in actions) == list(range(last + 1, last + 1 + len(requests)))
    assert {(r.account_id, r.tran_code) for r in actions} == {(r.account_id, r.tran_code) for r in requests}
    warnings = {r.account_action_id for r in actions if r.tran_code == "CERT_EMAIL_REQ"}
    assert warnings and {r.account_action_id for r in links} == warnings
