"""Anomaly scoring that ranks journal entries for review.

The baseline is learned from the journal itself. Each feature is scored by its surprisal, in bits, relative to the most
frequent value in the entry's peer group. The anomaly score is the L2 norm of the feature scores, so that one very rare
value outweighs several slightly unusual ones, and every score can be explained by its features.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    desc,
    expr,
    greatest,
    inline,
    lit,
    log2,
    rint,
    sqrt,
    struct,
    to_date,
    when,
)

from ledgerfold.functions.periods import MONTH_COLUMN, with_month
from ledgerfold.layers.silver import filter_complete_entries, with_status
from ledgerfold.learning.coding import PostingTypeClassifier
from ledgerfold.operators.joins import lookup
from ledgerfold.session import run_concurrently
from ledgerfold.sources.extracts import LedgerTables, read_ledger_tables
from ledgerfold.sources.schemas import COST_CENTRE, POSTING_TYPE
from ledgerfold.workspace import materialize, written


class AnomalyFeature(NamedTuple):
    """SQL expressions for a feature's low-cardinality bin (``band``) and its peer group keys (``peers``)."""

    band: str
    peers: str


# Features with few peer groups, whose frequency tables stay small regardless of journal size.
GENERAL_FEATURES = {
    # Sign and magnitude relative to the typical amount for the type and currency, in log-scale bins of about 3x.
    "amount": AnomalyFeature(
        "int(sign(amount) * (1000 + rint(2 * (log10(abs(amount)) - usual_digits))))",
        "posting_type_id",
    ),
    # Days between the journal date and the creation date, in log-scale bins of 4x.
    "delay": AnomalyFeature(
        "int(sign(delay) * ceil(log(4, abs(delay) + 1)))", "posting_type_id"
    ),
    # Creation time of day, in three-hour bins. A null timestamp is already scored by the delay feature.
    "hour": AnomalyFeature(
        "hour(created_date) div 3", "posting_type_id, hour_band IS NULL"
    ),
    # Whether the posting type and the cost centre are active.
    "status": AnomalyFeature(
        "int(type_status = 'active') + 2 * int(centre_status = 'active')", MONTH_COLUMN
    ),
    # Whether the description makes another posting type over 100 times as likely as the assigned one.
    "wording": AnomalyFeature(
        "ifnull(confidence > 100 * own_chance, false)", "posting_type_id"
    ),
}

# The posting type, among the active types the cost centre uses. This frequency table grows with the number of centres.
CENTRE_FEATURES = {
    "centre": AnomalyFeature(
        "IF(type_status = 'active', posting_type_id, NULL)",
        "cost_centre_id, centre_band IS NULL",
    ),
}

_ALL_FEATURES = GENERAL_FEATURES | CENTRE_FEATURES
_OUTPUT_COLUMNS = (
    "journal_entry_id",
    "journal_date",
    MONTH_COLUMN,
    "posting_type_id",
    "cost_centre_id",
    "currency_code",
    "amount",
)


def compute_anomaly_scores(tables: LedgerTables) -> DataFrame:
    """Return every complete entry with its per-feature surprisal, anomaly score, main reason and monthly rank.

    ``main_reason`` is null when the score is 0.
    """
    bits = {name: col(f"{name}_bits") for name in _ALL_FEATURES}
    score = rint(100 * sqrt(sum(value * value for value in bits.values()))) / 100
    top_feature = coalesce(
        *(when(value == greatest(*bits.values()), name) for name, value in bits.items())
    )
    with written(_with_bins(tables)) as binned:
        scored = _with_surprisal(binned).select(
            *_OUTPUT_COLUMNS,
            *bits.values(),
            score.alias("anomaly_score"),
            when(score > 0, top_feature).alias("main_reason"),
        )
        materialized_scores = materialize(scored)
    return _with_monthly_rank(materialized_scores)


def entry_anomaly_score(spark: SparkSession, source: str) -> DataFrame:
    """Rank each month's entries by how anomalous their amount, timing, cost centre, posting type and description are."""
    return compute_anomaly_scores(read_ledger_tables(spark, source))


def _with_bins(tables: LedgerTables) -> DataFrame:
    entries = with_status(
        filter_complete_entries(tables.entries),
        POSTING_TYPE,
        tables.posting_types,
        "type_status",
    )
    group_keys = ["posting_type_id", "currency_code"]
    model, mean_log_amounts = run_concurrently(
        entries.sparkSession,
        lambda: PostingTypeClassifier.train(entries.filter("type_status = 'active'")),
        lambda: materialize(
            tables.entries.groupBy(*group_keys).agg(
                expr("avg(log10(abs(amount))) AS usual_digits")
            )
        ),
    )
    return (
        with_month(
            with_status(
                model.score(entries), COST_CENTRE, tables.cost_centres, "centre_status"
            )
        )
        .transform(lookup, mean_log_amounts, group_keys)
        .withColumn("delay", datediff(to_date("created_date"), "journal_date"))
        .selectExpr(
            *_OUTPUT_COLUMNS,
            *(
                f"{feature.band} AS {name}_band"
                for name, feature in _ALL_FEATURES.items()
            ),
        )
    )


def _bin_key(name: str) -> Column:
    """Hash the feature name, peer group and bin into one key, so all features are counted and joined the same way."""
    return expr(
        f"xxhash64('{name}', {_ALL_FEATURES[name].peers}, '/', {name}_band) AS cell"
    )


def _compute_surprisal(binned: DataFrame) -> DataFrame:
    """Compute the surprisal (``bits``) per bin key (``cell``) in one pass. Small peer groups yield only low values."""
    bin_structs = (
        struct(
            _bin_key(name),
            expr(f"xxhash64('{name}', {feature.peers})"),
            lit(name in CENTRE_FEATURES),
        )
        for name, feature in _ALL_FEATURES.items()
    )
    bin_counts = binned.select(
        inline(array(*bin_structs)).alias("cell", "peers", "per_centre")
    )
    bin_counts = bin_counts.groupBy(*bin_counts.columns).count()
    max_count = F.max("count").over(Window.partitionBy("peers"))
    return materialize(
        bin_counts.select(
            "cell", "per_centre", log2(max_count / col("count")).alias("bits")
        )
    )


def _with_surprisal(binned: DataFrame) -> DataFrame:
    surprisal = _compute_surprisal(binned)
    # Materialize the general features separately so they stay small enough to broadcast for any number of centres.
    general = materialize(surprisal.filter("NOT per_centre"))
    df = binned
    for name in (*CENTRE_FEATURES, *GENERAL_FEATURES):
        bits = (surprisal if name in CENTRE_FEATURES else general).select(
            "cell", col("bits").alias(f"{name}_bits")
        )
        df = df.select("*", _bin_key(name)).join(bits, "cell", "left").drop("cell")
    return df


def _with_monthly_rank(scored: DataFrame) -> DataFrame:
    """Add ``rank_in_month`` from counts per score. With two decimals, a month has at most a few thousand scores."""
    keys = [MONTH_COLUMN, "anomaly_score"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(MONTH_COLUMN).orderBy(desc("anomaly_score"))
    )
    ranks = (
        scored.groupBy(*keys)
        .count()
        .select(*keys, (cumulative_count - col("count") + 1).alias("rank_in_month"))
    )
    return scored.join(materialize(ranks), keys, "left").select(
        *scored.columns, "rank_in_month"
    )
