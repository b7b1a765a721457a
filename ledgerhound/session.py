"""SparkSession creation and configuration for ledgerhound jobs."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # In local mode all tasks share the driver heap, and the default is too small. spark-submit sets its own value.
    "spark.driver.memory": "4g",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs repeat their stages, so let them reuse already optimised classes from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_settings_lock = threading.RLock()
_small_batch_ref_counts: Counter[SparkSession] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("ledgerhound").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. Holds a lock, so keep the block short."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about 2 MB, unless the session sets its own limit.

    Contexts may be long-lived and overlap across threads. They are reference counted, and the last
    one to exit unsets the limit.
    """
    with _settings_lock:
        if (
            manages_limit := spark in _small_batch_ref_counts
            or spark.conf.get(_ARROW_BATCH_BYTES, None) is None
        ):
            spark.conf.set(_ARROW_BATCH_BYTES, 2 << 20)
            _small_batch_ref_counts[spark] += 1
    try:
        yield
    finally:
        if manages_limit:
            with _settings_lock:
                _small_batch_ref_counts[spark] -= 1
                if not _small_batch_ref_counts[spark]:
                    del _small_batch_ref_counts[spark]
                    spark.conf.unset(_ARROW_BATCH_BYTES)
