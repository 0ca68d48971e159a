"""The inbound run agrees with the owner change job, and its tables hold what the replay decided."""

from gridbook.operators import replay as RP
from gridbook.plans import inbound
from gridbook.sources import Tables


def test_replay_refuses_the_same_owner_changes(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    decided = {r.account_action_id: r.outcome for r in inbound.action_owner_transfer(spark, f"{data_root}/sf0.01").collect()}
    replayed = {r.account_action_id: r.outcome for r in RP.replay_steps(t.account_actions, t.accounts).collect() if r.account_action_id in decided}
    refused = {i for i, outcome in decided.items() if outcome == "NEEDS_REVIEW"}
    assert refused and replayed.keys() == decided.keys()
    assert all(replayed[i] == "NEEDS_REVIEW" for i in refused)


def test_written_tables(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    inbound.write_inbound_action_run(spark, folder, str(tmp_path))
    t = Tables(spark, folder)
    before = {r.account_id: r for r in t.accounts.collect()}
    final = {r.account_id: r for r in inbound.action_replay(spark, folder).collect()}
    after = {r.account_id: r for r in spark.read.parquet(f"{tmp_path}/accounts.parquet").collect()}
    assert after.keys() == before.keys()
    for i, row in after.items():
        assert all(row[c] == (final[i] if i in final and c in RP.STATE else before[i])[c] for c in t.accounts.columns)
    log = spark.read.parquet(f"{tmp_path}/account_status_log_new.parquet").collect()
    assert {r.account_id: r.status for r in log} == {i: r.status for i, r in final.items() if r.status != before[i].status}
    last = t.account_status_log.agg({"account_status_log_id": "max"}).first()[0]
    assert sorted(r.account_status_log_id for r in log) == list(range(last + 1, last + 1 + len(log)))
    assert all(r.logged_ts for r in log)
    outcomes = {r.account_action_id: r.outcome for r in RP.replay_steps(t.account_actions, t.accounts).collect()}
    stamped = spark.read.parquet(f"{tmp_path}/account_actions.parquet")
    assert stamped.columns == t.account_actions.columns and stamped.count() == t.account_actions.count()
    assert all(r.status in (outcomes.get(r.account_action_id, r.status), "RESPONDED_TO") for r in stamped.collect())
