"""The streams read the whole action table, be it one file or a folder of files."""

import datetime as dt

import pytest

from gridbook.plans import streams
from gridbook.streaming.jobs import run_daily_request_cap
from tests.tables import make

# Requests made up for the test: account 1 is capped, account 2 is not; the last two fall on another day.
DAYS = [(1, 1), (1, 1), (2, 1), (2, 1), (1, 2), (2, 2)]


@pytest.fixture
def snapshot(spark, tmp_path):
    """Writes the tables, with the actions in as many files as asked for."""
    def write(files: int) -> str:
        folder = f"{tmp_path}/in-{files}"
        actions = [{"account_action_id": i, "account_id": a, "account_num": str(a), "utility_code": f"U{a}", "tran_code": "ENROLL_REQ", "status": "LOADED",
                    "file_type": "TO_UTILITY", "tran_ts": dt.datetime(2024, 5, day, 9), "loaded_ts": dt.datetime(2024, 5, day, 10)}
                   for i, (a, day) in enumerate(DAYS, 1)]
        make(spark, "account_actions", actions).repartition(max(files, 1)).write.parquet(f"{folder}/account_actions.parquet")
        make(spark, "accounts", [{"account_id": a, "esco_code": "E", "utility_code": f"U{a}", "commodity": "GAS"} for a in (1, 2)]
             ).write.parquet(f"{folder}/accounts.parquet")
        make(spark, "market_settings", [{"setting_id": a, "esco_code": "E", "utility_code": f"U{a}", "commodity": "GAS", "active_flag": True,
                                         "daily_request_cap_flag": a == 1} for a in (1, 2)]).write.parquet(f"{folder}/market_settings.parquet")
        return folder
    return write


def test_daily_cap_reads_a_table_of_several_files(spark, snapshot):
    rows = streams.stream_daily_request_cap(spark, snapshot(3)).collect()
    assert sorted((r.account_id, r.request_day.day, r.capped) for r in rows) == [(1, 1, True), (1, 2, True), (2, 1, False), (2, 1, False), (2, 2, False)]


def test_ingest_reads_a_table_of_several_files(spark, snapshot):
    assert streams.stream_action_ingest(spark, snapshot(3)).count() == 4  # one row per message content


def test_no_files_give_no_requests(spark, snapshot, tmp_path):
    tables = snapshot(1)
    (tmp_path / "empty").mkdir()
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    out = run_daily_request_cap(spark, f"{tmp_path}/empty", read("accounts"), read("market_settings"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert out.columns == ["account_id", "request_day", "capped", "account_action_id"] and out.count() == 0
