"""Tests that releasing driver memory is safe, including on JVMs without native heap trimming."""

from resow import session


def test_results_remain_readable_after_native_heap_trim(spark):
    joined_df = spark.range(5).join(spark.range(3).hint("broadcast"), "id")
    assert sorted(joined_df.collect()) == [(0,), (1,), (2,)]
    assert session.trim_native_heap(spark)
    session.release_finished_work(spark)
    assert sorted(joined_df.collect()) == [(0,), (1,), (2,)]


def test_unsupported_trim_command_does_not_raise(spark, monkeypatch):
    monkeypatch.setattr(session, "TRIM_COMMAND", "noSuchCommand")
    assert not session.trim_native_heap(spark)
    session.release_finished_work(spark)
    assert spark.range(3).count() == 3
