"""Per-account activity queries: amounts, timing, categories, channels and bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.functions.sides import RECV, SEND, count_legs
from ledgerhound.operators import measures
from ledgerhound.operators.channels import compute_channel_breakdown, count_channels
from ledgerhound.operators.currency import convert_transfers, sum_in_home_currency
from ledgerhound.operators.features import send_frequency_features
from ledgerhound.operators.ledger import flag_transfers, parse_transfers, to_legs
from ledgerhound.operators.timeline import count_pass_through, rolling_activity
from ledgerhound.queries import sql
from ledgerhound.queries.ledger import typed_ledger
from ledgerhound.rules import LedgerRules
from ledgerhound.sources.tables import LEDGER, RATES, read_table


def _flagged_legs(spark: SparkSession, folder: str) -> DataFrame:
    return to_legs(flag_transfers(typed_ledger(spark, folder)))


def _per_account_sql(select_list: str, from_clause: str = "legs") -> str:
    return f"WITH {sql.LEDGER_VIEWS} SELECT acct, {select_list} FROM {from_clause} GROUP BY acct"


def _amount_stats(spark: SparkSession, folder: str, side: str) -> DataFrame:
    legs_df = to_legs(typed_ledger(spark, folder).withColumn("side", F.lit(side)))
    return legs_df.groupBy("acct").agg(*measures.amount_stats(side))


def _amount_stats_sql(side: str) -> str:
    select_list = f"""
        {sql.total("txn_amt")} AS total_{side}_amt, total_{side}_amt / count(*) AS avg_{side}_amt,
        stddev_samp(txn_amt) AS std_{side}_amt, max(txn_amt) AS max_{side}_amt, min(txn_amt) AS min_{side}_amt,
        count(*) AS {side}_count"""
    return _per_account_sql(select_list, f"legs WHERE side = '{side}'")


def send_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sum, mean, standard deviation, min, max and count of amounts sent per account."""
    return _amount_stats(spark, folder, SEND)


SEND_AMOUNT_STATS_SQL = _amount_stats_sql(SEND)


def recv_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sum, mean, standard deviation, min, max and count of amounts received per account."""
    return _amount_stats(spark, folder, RECV)


RECV_AMOUNT_STATS_SQL = _amount_stats_sql(RECV)


def night_weekend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count night and weekend transfers per account. Unparseable times default to 0 and count as night."""
    return _flagged_legs(spark, folder).groupBy("acct").agg(*measures.timing_counts())


NIGHT_WEEKEND_COUNTS_SQL = _per_account_sql(
    f"{sql.counts_per_side('night', 'is_night')}, {sql.counts_per_side('weekend', 'is_weekend')}"
)


def strict_night_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count night transfers per account, accepting colon-separated times and counting invalid times separately."""
    parsed_df = parse_transfers(
        read_table(spark, folder, LEDGER), LedgerRules(times_with_colons=True)
    )
    return to_legs(parsed_df).groupBy("acct").agg(*measures.strict_night_counts())


STRICT_NIGHT_COUNTS_SQL = _per_account_sql(
    f"{sql.counts_per_side('night', '(hour >= 22 OR hour <= 6)')}, {sql.counts_per_side('untimed', 'hour IS NULL')}",
    """(
    SELECT acct, side, try_cast(regexp_extract(
        coalesce(printf('%d:%02d:%02d', clock // 10000, clock // 100 % 100, clock % 100), time_text),
        '^ *([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] *$', 1) AS INT) AS hour
    FROM legs)""",
)


def transfer_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count self, cross-bank and foreign-currency transfers per account."""
    return _flagged_legs(spark, folder).groupBy("acct").agg(*measures.category_counts())


TRANSFER_CATEGORY_COUNTS_SQL = _per_account_sql(
    f"""
    count(*) FILTER (side = 'send' AND is_self) AS self_txn_count,
    count(*) FILTER (side = 'recv' AND is_self) AS self_txn_recv_count,
    {sql.counts_per_side("cross_bank", "peer_type = '02'")}, {sql.counts_per_side("foreign", "is_foreign")}"""
)


def large_small_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each account's transfers that are unusually large or small relative to the ledger mean."""
    return _flagged_legs(spark, folder).groupBy("acct").agg(*measures.size_counts())


LARGE_SMALL_COUNTS_SQL = _per_account_sql(
    f"{sql.counts_per_side('large', 'is_large')}, {sql.counts_per_side('small', 'is_small')}"
)


def activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's first and last active days, and the date span and frequency of its outgoing transfers."""
    legs_df = to_legs(typed_ledger(spark, folder))
    dates_df = legs_df.groupBy("acct").agg(
        *measures.activity_dates(), count_legs(SEND).alias("send_count")
    )
    return dates_df.withColumns(send_frequency_features()).drop("send_count")


ACTIVITY_SPAN_SQL = _per_account_sql("""
    min(txn_date) FILTER (side = 'send') AS first_send_date, max(txn_date) FILTER (side = 'send') AS last_send_date,
    min(txn_date) FILTER (side = 'recv') AS first_recv_date, max(txn_date) FILTER (side = 'recv') AS last_recv_date,
    coalesce(last_send_date - first_send_date, 0) AS txn_span,
    count(*) FILTER (side = 'send') / (txn_span + 1) AS txn_frequency""")


def channel_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct channels each account uses to send and to receive."""
    return count_channels(to_legs(read_table(spark, folder, LEDGER)))


CHANNEL_DIVERSITY_SQL = _per_account_sql("""
    count(DISTINCT channel_type) FILTER (side = 'send') AS channel_diversity_send,
    count(DISTINCT channel_type) FILTER (side = 'recv') AS channel_diversity_recv""")


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each account's transfers by side and channel, flagging the most frequent channel per side."""
    return compute_channel_breakdown(to_legs(read_table(spark, folder, LEDGER)))


CHANNEL_MIX_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT acct, side, channel_type, count(*) AS txn_count,
       count(*) / sum(count(*)) OVER (PARTITION BY acct, side) AS txn_share,
       row_number() OVER (PARTITION BY acct, side ORDER BY count(*) DESC, channel_type) = 1 AS is_main
FROM legs WHERE channel_type IS NOT NULL GROUP BY acct, side, channel_type"""


def home_currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each account's sent and received amounts in the home currency, using rates as of the transfer date."""
    return sum_in_home_currency(
        convert_transfers(typed_ledger(spark, folder), read_table(spark, folder, RATES))
    )


HOME_CURRENCY_TOTALS_SQL = _per_account_sql(
    f"""
    coalesce(fsum(home_amt) FILTER (side = 'send'), 0) AS total_send_twd,
    coalesce(fsum(home_amt) FILTER (side = 'recv'), 0) AS total_recv_twd,
    {sql.counts_per_side("unconverted", "home_amt IS NULL")}""",
    """(
    SELECT acct, side, txn_amt * CASE WHEN legs.currency_type = 'TWD' THEN 1 ELSE rate END AS home_amt
    FROM legs ASOF LEFT JOIN (
        SELECT currency_type, rate_day, avg(twd_per_unit) AS rate FROM currency_rate
        WHERE isfinite(twd_per_unit) AND twd_per_unit > 0 AND rate_day IS NOT NULL GROUP BY ALL
    ) rates ON legs.currency_type = rates.currency_type AND txn_date >= rate_day)""",
)


def rolling_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's rolling 7-day volume and distinct payer count to reveal activity bursts."""
    return rolling_activity(parse_transfers(read_table(spark, folder, LEDGER)))


ROLLING_ACCOUNT_ACTIVITY_SQL = f"""
WITH {sql.LEDGER_VIEWS}, active AS (SELECT DISTINCT acct, day FROM legs)
SELECT active.acct, active.day AS txn_date,
       count(*) FILTER (side = 'send') AS send_count, {sql.total("txn_amt", "side = 'send'")} AS total_send_amt,
       count(*) FILTER (side = 'recv') AS recv_count, {sql.total("txn_amt", "side = 'recv'")} AS total_recv_amt,
       count(DISTINCT peer) FILTER (side = 'recv') AS unique_send_accts
FROM active JOIN legs ON legs.acct = active.acct AND legs.day BETWEEN active.day - 6 AND active.day
GROUP BY active.acct, active.day"""


def rapid_pass_through(spark: SparkSession, folder: str) -> DataFrame:
    """Count each account's transfers sent within an hour of receiving money, a sign of a pass-through account."""
    return count_pass_through(parse_transfers(read_table(spark, folder, LEDGER)))


RAPID_PASS_THROUGH_SQL = f"""
WITH {sql.LEDGER_VIEWS}, counted AS (
    SELECT from_acct, to_acct, amount,
           day * 86400 + clock // 10000 * 3600 + clock // 100 % 100 * 60 + clock % 100 AS moment
    FROM typed
    WHERE from_acct <> to_acct AND amount > 0 AND day IS NOT NULL
      AND clock BETWEEN 0 AND 235959 AND clock // 100 % 100 < 60 AND clock % 100 < 60
), sends AS (
    SELECT *, EXISTS (
        SELECT 1 FROM counted receipt
        WHERE receipt.to_acct = sent.from_acct AND sent.moment - receipt.moment BETWEEN 0 AND 3600
    ) AS is_rapid
    FROM counted sent
)
SELECT from_acct AS acct, count(*) AS send_count, count(*) FILTER (is_rapid) AS rapid_count,
       {sql.total("amount", "is_rapid")} AS rapid_amt
FROM sends GROUP BY from_acct"""
