"""Tests comparing approximate queries with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pytest import approx

from ledgerhound.operators.sketches import PERCENTILES, estimate_degrees
from ledgerhound.queries import estimates, sql
from ledgerhound.queries.counterparties import DISTINCT_COUNTERPARTIES_SQL
from tests.support import data_folder, sql_rows


@pytest.fixture(params=["large", "awkward"])
def folder(request, folders):
    return data_folder("sf0.1") if request.param == "large" else folders["awkward"]


def test_approx_degrees_are_within_tolerance(spark, folder):
    exact = sorted(sql_rows(DISTINCT_COUNTERPARTIES_SQL, folder))
    estimated = sorted(
        estimates.approx_distinct_counterparties(spark, folder).collect()
    )
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for i in (1, 2):
            assert abs(estimated_row[i] - exact_row[i]) <= max(
                0.05 * exact_row[i], min(exact_row[i], 1)
            )


def test_approx_degree_of_large_hub_is_within_tolerance(spark):
    ledger_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("from_acct"), F.lit("hub").alias("to_acct")
    )
    assert estimate_degrees(ledger_df).filter(
        "acct = 'hub'"
    ).first().approx_send_accts == approx(200_000, rel=0.05)


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    query = f"""WITH {sql.LEDGER_VIEWS}
        SELECT coalesce(currency_type, 'UNK'), list(amount ORDER BY amount)
        FROM typed WHERE amount IS NOT NULL GROUP BY 1"""
    exact = dict(sql_rows(query, folder))
    rows = sorted(estimates.approx_amount_quantiles(spark, folder).collect())
    assert [row[:3] for row in rows] == [
        (name, pct, len(exact[name])) for name in sorted(exact) for pct in PERCENTILES
    ]
    for currency, pct, count, amount in rows:
        min_rank = bisect_left(exact[currency], amount) + 1
        max_rank = bisect_right(exact[currency], amount)
        tolerance = 0.001 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
        )


def test_heavy_hitters_match_exact_counts(spark, folder):
    query = f"""WITH {sql.LEDGER_VIEWS}
        SELECT side, acct, count(*) AS legs, (sum(count(*)) OVER (PARTITION BY side))::BIGINT AS all_legs
        FROM legs GROUP BY side, acct QUALIFY 500 * count(*) >= all_legs"""
    assert sorted(estimates.approx_heavy_hitters(spark, folder).collect()) == sorted(
        sql_rows(query, folder)
    )
