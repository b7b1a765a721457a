"""Temporary Spark config values are unset on exit and never override values set by the user."""

from contextlib import ExitStack

from ledgerhound.session import small_arrow_batches

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_limit_persists_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    first_context = ExitStack()
    first_context.enter_context(small_arrow_batches(session))
    with small_arrow_batches(session):
        first_context.close()
        assert session.conf.get(ARROW_BATCH_BYTES_KEY, None) is not None
    assert session.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_existing_arrow_batch_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "9m")
    with small_arrow_batches(session):
        assert session.conf.get(ARROW_BATCH_BYTES_KEY, None) == "9m"
    assert session.conf.get(ARROW_BATCH_BYTES_KEY, None) == "9m"
