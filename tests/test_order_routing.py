"""The combined duplicate codes used for routing equal the four separate duplicate passes."""

import pytest
from pyspark.sql import functions as F

from gridbook.operators import orders as O
from gridbook.sources import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_codes_match_separate_passes(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    oa, ms = t.ord_accounts, t.market_settings
    expected = set()
    expected |= {(r.ord_account_id, "DUPLICATE_ORDER") for r in O.order_batch_duplicates(oa).collect()}
    expected |= {(r.ord_account_id, "DUPLICATE_PREFIX") for r in O.order_prefix_duplicates(oa, ms).collect()}
    expected |= {(r.ord_account_id, "DUPLICATE_GREEN") for r in O.order_green_duplicates(oa).collect()}
    for r in O.order_prior_sale_flags(oa).collect():
        if r.prior_sale_flag:
            expected.add((r.ord_account_id, "PRIOR_SALE"))
        if r.prior_green_flag:
            expected.add((r.ord_account_id, "PRIOR_GREEN_SALE"))
    codes = O.duplicate_codes(O.with_account_key(O.distinct_orders(oa)), ms)
    got = {(r.ord_account_id, r.code) for r in codes.select("ord_account_id", F.explode("dup_errors").alias("code")).collect()}
    assert got == expected


def test_single_order_mode_reports_without_routing(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    some = O.order_validate(t.ord_accounts, t.accounts, t.market_settings).orders.where("new_status <> old_status").first()
    one = O.order_validate(t.ord_accounts, t.accounts, t.market_settings, ord_account_id=some.ord_account_id).orders.collect()
    assert len(one) == 1 and one[0].new_status == one[0].old_status and one[0].errors == some.errors
