"""Malformed and oversized patch items send the whole message to review; the texts are made up for the test."""

import pytest

from gridbook.operators.lifecycle import action_change_request
from gridbook.operators.replay import _patch_valid, parse_patch_items
from tests.tables import make

PATCHES = {
    "[end_date] = '2024-05-01', [meter_num] = 'M1'": True,
    "[end_date] = '2024-05-01', [meter_num] = M1": False,
    "[cust_id] = 12;": True,
    "[end_date] = '2024-05-01'; [meter_num] = 'M1'": False,
    "[end_date] = '2024-05-01' [meter_num] = 'M1'": False,
    "[cust_id] = 12345678901234567890": False,
    "meter": False,
}


def test_messages_with_a_bad_item_go_to_review(spark):
    actions = make(spark, "account_actions", [
        {"account_action_id": i, "account_id": 1, "tran_code": "CHANGE_REQ", "status": "LOADED", "file_type": "FROM_UTILITY", "change_value": text}
        for i, text in enumerate(PATCHES)])
    rows = action_change_request(actions, make(spark, "accounts", [{"account_id": 1, "status": "ACTIVE"}])).collect()
    for i, good in enumerate(PATCHES.values()):
        assert {r.outcome for r in rows if r.account_action_id == i} == {"PROCESSED" if good else "NEEDS_REVIEW"}


@pytest.mark.parametrize("text", PATCHES)
def test_replay_agrees(text):
    items = parse_patch_items(text)
    assert (bool(items) and all(_patch_valid(*item) for item in items)) == PATCHES[text]
