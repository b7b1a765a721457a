import pytest

pytest.register_assert_rewrite("tests.support")

from ledgerhound.session import build_session
from ledgerhound.sources.tables import LEDGER
from tests import awkward
from tests.support import make_arrow_table, data_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The remaining settings only reduce per-job overhead, as the tests run thousands of tiny jobs.
        "spark.default.parallelism": "2",
        "spark.buffer.pageSize": "1m",
        "spark.shuffle.sort.bypassMergeThreshold": "0",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds an input DataFrame (the ledger by default) from tuples."""
    return lambda rows, name=LEDGER: spark.createDataFrame(make_arrow_table(name, rows))


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins to get the join plans of a large ledger."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    return {
        "generated": data_folder("sf0.001"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
