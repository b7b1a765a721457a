"""Training set queries: splitting, weighting, sampling, scaling, oversampling and diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.operators.diagnostics import (
    measure_feature_drift,
    measure_class_separation,
)
from ledgerhound.operators.features import BEHAVIOUR_FEATURES
from ledgerhound.operators.neighbours import nearest_neighbours
from ledgerhound.operators.oversampling import oversample
from ledgerhound.operators.sampling import (
    assign_holdout,
    undersample,
    add_class_weights,
)
from ledgerhound.operators.scaling import Scaler
from ledgerhound.operators.split import OTHER, snapshot_accounts
from ledgerhound.plans.presets import BALANCED, SMOTE
from ledgerhound.plans.training import (
    compare_class_balance,
    prepare_accounts,
    training_labels,
)
from ledgerhound.queries import sql
from ledgerhound.queries.accounts import RESOLVE_ACCOUNT_TYPE_SQL
from ledgerhound.queries.features import (
    BALANCED_FEATURES_SQL,
    SMOTE_FEATURES_SQL,
    behaviour_features_sql,
)
from ledgerhound.sources.tables import ALERTS, LEDGER, read_inputs, read_table
from ledgerhound.workspace import materialize

_VECTOR_SQL = f"[{', '.join(BEHAVIOUR_FEATURES)}]::DOUBLE[] AS features"


def _split_sql(features_sql: str) -> str:
    return f"""
SELECT acct, CASE WHEN acct IN {sql.WATCHED} THEN 'score' ELSE 'train' END AS split,
       CASE WHEN acct NOT IN {sql.WATCHED} THEN (acct IN {sql.ALERTED})::INT END AS label, {_VECTOR_SQL}
FROM ({features_sql}) WHERE acct_type = '01' OR acct IN {sql.WATCHED}"""


def _unpivot_features_sql(features_sql: str) -> str:
    return f"""
SELECT acct, split, label, unnest({list(BEHAVIOUR_FEATURES)}) AS feature,
       generate_subscripts(features, 1) AS place, unnest(features) AS value
FROM ({_split_sql(features_sql)})"""


def train_score_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return feature vectors for the labelled home-bank training accounts and the watchlist accounts to score."""
    inputs = read_inputs(spark, folder)
    prepared = prepare_accounts(inputs, BALANCED)
    prepared.report(inputs.watchlist)
    return prepared.accounts.filter(F.col("split") != OTHER)


TRAIN_SCORE_SPLIT_SQL = _split_sql(BALANCED_FEATURES_SQL)


def point_in_time_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build monthly snapshots with features from past transfers only and labels from the next month's alerts."""
    return snapshot_accounts(
        read_table(spark, folder, LEDGER), read_table(spark, folder, ALERTS)
    )


POINT_IN_TIME_TRAINING_SET_SQL = " UNION ALL ".join(
    f"""
SELECT {cutoff}::BIGINT AS cutoff_day, acct, coalesce(alert_day <= {cutoff + 30}, false)::INT AS label, {_VECTOR_SQL}
FROM ({behaviour_features_sql(f"(FROM acct_transaction WHERE {sql.truncate_to_integer('txn_date')} <= {cutoff})")})
LEFT JOIN {sql.ALERT_DAYS} USING (acct)
ANTI JOIN (FROM acct_alert WHERE {sql.number("alert_date")} IS NULL) USING (acct)
WHERE acct_type = '01' AND coalesce(alert_day > {cutoff}, true)"""
    for cutoff in (30, 60, 90)
)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare training set size and class imbalance across the basic, SMOTE and balanced presets."""
    return compare_class_balance(read_inputs(spark, folder))


CLASS_BALANCE_SQL = f"WITH {sql.LEDGER_VIEWS} " + " UNION ALL ".join(
    f"""
SELECT '{preset}' AS preset, count(label) AS train_count, count(*) FILTER (label = 1) AS positive_count,
       count(*) FILTER (label = 0) AS negative_count, avg(label) AS positive_rate,
       count(*) FILTER (acct IN {sql.WATCHED}) AS score_count
FROM (SELECT acct, CASE WHEN {train_filter} AND acct NOT IN {sql.WATCHED} THEN (acct IN {sql.ALERTED})::INT END AS label
      FROM {accounts})"""
    for preset, accounts, train_filter in (
        ("basic", "types", "true"),
        ("smote", "types", "acct_type = '01'"),
        (
            "balanced",
            f"{sql.KNOWN_ACCOUNTS} LEFT JOIN types USING (acct)",
            "coalesce(acct_type, '01') = '01'",
        ),
    )
)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each training account so that both classes have the same total weight."""
    return add_class_weights(training_labels(read_inputs(spark, folder)))


CLASS_WEIGHTS_SQL = f"""
SELECT acct, label, count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM (SELECT acct, (acct IN {sql.ALERTED})::INT AS label FROM ({RESOLVE_ACCOUNT_TYPE_SQL})
      WHERE acct_type = '01' AND acct NOT IN {sql.WATCHED})"""


def stratified_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign 20% of the training accounts to a holdout set using exact stratification by class."""
    return assign_holdout(training_labels(read_inputs(spark, folder)))


def balanced_undersample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw one class-balanced training sample per tree of the balanced random forest."""
    return undersample(
        training_labels(read_inputs(spark, folder)), BALANCED.classifier.trees
    )


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Convert training and watchlist features to z-scores, fitting the scaler on training accounts only."""
    prepared = prepare_accounts(read_inputs(spark, folder), SMOTE)
    return Scaler.fit(prepared.train).transform(
        prepared.accounts.filter(F.col("split") != OTHER).drop("label")
    )


STANDARDIZED_FEATURES_SQL = f"""
WITH cells AS ({_unpivot_features_sql(SMOTE_FEATURES_SQL)})
SELECT acct, split, list((value - centre) / divisor ORDER BY place) AS features
FROM cells JOIN (
    SELECT place, favg(value) AS centre, CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS divisor
    FROM cells WHERE split = 'train' GROUP BY place
) USING (place)
GROUP BY acct, split"""


def _scaled_training_set(spark: SparkSession, folder: str) -> DataFrame:
    train_df = prepare_accounts(read_inputs(spark, folder), SMOTE).train
    return materialize(Scaler.fit(train_df).transform(train_df))


def minority_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest alerted neighbours of each alerted training account."""
    return nearest_neighbours(_scaled_training_set(spark, folder).filter("label = 1"))


MINORITY_NEIGHBOURS_SQL = f"""
WITH positives AS (FROM ({STANDARDIZED_FEATURES_SQL}) WHERE split = 'train' AND acct IN {sql.ALERTED})
SELECT acct, row_number() OVER (PARTITION BY acct ORDER BY round(distance, 9), neighbour_acct)::INT AS neighbour_rank,
       neighbour_acct, distance
FROM (SELECT a.acct, b.acct AS neighbour_acct, list_distance(a.features, b.features) AS distance
      FROM positives a JOIN positives b ON a.acct <> b.acct)
QUALIFY neighbour_rank <= 5"""


def approx_minority_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each alerted training account's five nearest alerted neighbours by pruning unlikely cells."""
    return nearest_neighbours(
        _scaled_training_set(spark, folder).filter("label = 1"), exact=False
    )


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the synthetic alerted accounts that balance the scaled training set using SMOTE."""
    synthetic_df = oversample(_scaled_training_set(spark, folder)).filter(
        "sample_no IS NOT NULL"
    )
    return synthetic_df.select(
        "sample_no", "label", "base_acct", "neighbour_acct", "gap", "features"
    )


def feature_class_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each individual feature separates alerted from normal training accounts."""
    prepared = prepare_accounts(read_inputs(spark, folder), BALANCED)
    return measure_class_separation(prepared.train, prepared.feature_names)


FEATURE_CLASS_SEPARATION_SQL = f"""
WITH cells AS (FROM ({_unpivot_features_sql(BALANCED_FEATURES_SQL)}) WHERE split = 'train'), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY round(value, 6))
              + (count(*) OVER (PARTITION BY feature, round(value, 6)) - 1) / 2 AS mid_rank
    FROM cells
)
SELECT feature, favg(value) FILTER (label = 1) AS mean_positive, favg(value) FILTER (label = 0) AS mean_negative,
       (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
FROM (SELECT unnest({list(BEHAVIOUR_FEATURES)}) AS feature) LEFT JOIN ranked USING (feature) GROUP BY feature"""


def watchlist_feature_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's distribution drift between training and watchlist accounts."""
    prepared = prepare_accounts(read_inputs(spark, folder), BALANCED)
    return measure_feature_drift(prepared.accounts, prepared.feature_names)


WATCHLIST_FEATURE_SHIFT_SQL = f"""
WITH shares AS (
    SELECT *, count(*) FILTER (split = 'train') OVER up_to / nullif(count(*) FILTER (split = 'train') OVER whole, 0)
            - count(*) FILTER (split = 'score') OVER up_to / nullif(count(*) FILTER (split = 'score') OVER whole, 0)
           AS gap
    FROM ({_unpivot_features_sql(BALANCED_FEATURES_SQL)})
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY round(value, 6))
)
SELECT feature, favg(value) FILTER (split = 'train') AS train_mean, favg(value) FILTER (split = 'score') AS watch_mean,
       max(abs(gap)) AS ks_distance
FROM (SELECT unnest({list(BEHAVIOUR_FEATURES)}) AS feature) LEFT JOIN shares USING (feature) GROUP BY feature"""
