from epiflow.__main__ import main, query_names, replay_names
from epiflow.plans import writes


def test_lists_every_query_and_replay(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "lab_summary" in out and "user_delete_cascade" in out
    assert "metrics_long" in query_names() and "notification_requests" in replay_names()


def test_replay_publishes_outputs(spark, sf001, scratch, capsys):
    assert main(["replay", "sms_delivery_apply", sf001, "--out", scratch, "--master", "local[2]"]) == 0
    published = writes.latest_tables(spark, scratch)
    assert set(published) == {"sms_logs", "sms_delivery_unmatched"}
    assert spark.read.parquet(published["sms_logs"]).count() == spark.read.parquet(
        f"{sf001}/sms_logs.parquet").count()


def test_run_writes_a_new_folder(spark, sf001, scratch):
    out = f"{scratch}/poe"
    assert main(["run", "poe_by_point", sf001, "--out", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() == 20
