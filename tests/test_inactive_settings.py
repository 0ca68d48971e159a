"""Request caps and tracking numbers follow an account's settings row, active or not."""

import datetime as dt

from gridbook.operators.lifecycle import action_correlate
from gridbook.streaming.jobs import daily_request_cap
from tests.tables import make

KEY = {"esco_code": "E", "utility_code": "U", "commodity": "GAS"}


def test_inactive_row_counts(spark):
    accounts = make(spark, "accounts", [{"account_id": 1, **KEY}])
    settings = make(spark, "market_settings", [{"setting_id": 1, **KEY, "active_flag": False, "daily_request_cap_flag": True, "sub_tracking_flag": True}])
    sent = {"account_id": 1, "tran_ts": dt.datetime(2024, 5, 1, 8), "file_type": "TO_UTILITY", "status": "PROCESSED", "tran_code": "DROP_REQ"}
    answer = {**sent, "file_type": "FROM_UTILITY", "status": "LOADED", "tran_code": "DROP_RSP"}
    actions = make(spark, "account_actions", [
        {**sent, "account_action_id": 1, "request_tracking_num": "R", "sub_tracking_num": "S"},
        {**sent, "account_action_id": 2, "request_tracking_num": "T", "sub_tracking_num": "X"},
        {**answer, "account_action_id": 3, "request_tracking_num": "T", "sub_tracking_num": "S"}])
    assert daily_request_cap(actions, accounts, settings).count() == 1
    linked = action_correlate(actions, accounts, settings).collect()
    assert [r.account_action_id for r in linked] == [1]
