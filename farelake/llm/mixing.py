"""Upsample and downsample whole documents so that each source makes up its target share of a corpus.

At a sampling rate of 1.4, each document gets one copy, and a second with probability 0.4. Independent Bernoulli trials
would miss the target because of sampling variance. Pivotal sampling preserves each inclusion probability but correlates
the trials, so that the total is off by at most half a document.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructType

from farelake.functions.text import quoted
from farelake.llm.columns import private_name
from farelake.llm.numbering import with_position
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.session import create_local_df
from farelake.sources.scratch import Stage, staging

Source = str | None

# Probability mass is stored in fixed point at this scale per size unit, so transfers have no rounding error.
_MASS_PER_UNIT = 2**16

_RATES_SCHEMA = (
    "source string, source_size long, target double, whole int, chance double"
)


@dataclass(frozen=True)
class Mix:
    """A sampled mix: per-source rates, and the sampling keys (`ticket`) with `n_up` of their `n_rows` rounded up."""

    rates: DataFrame
    winners: DataFrame
    source: Column
    ticket: Column

    def assign_copies(self, docs: DataFrame) -> DataFrame:
        """Add `copies`, the number of times a document appears in the mix, and its source's `source_size` and `target`.

        `docs` must be the rows the mix was sampled from. Other columns are preserved unless they have an output name.
        """
        (
            source_col,
            total_col,
            target_col,
            base_col,
            prob_col,
            key_col,
            n_up_col,
            n_rows_col,
            rank_col,
        ) = temp_cols = [private_name() for _ in range(9)]
        with_rates = docs.join(
            self.rates.toDF(source_col, total_col, target_col, base_col, prob_col),
            self.source.eqNullSafe(col(source_col)),
            "left",
        )
        joined = with_rates.join(
            self.winners.toDF(key_col, n_up_col, n_rows_col),
            self.ticket == col(key_col),
            "left",
        )
        joined = joined.withColumn(rank_col, lit(0))
        if not self.winners.filter("n_up < n_rows").isEmpty():
            is_partial = coalesce(col(n_up_col) < col(n_rows_col), lit(False))
            ranked = _rank_duplicates(
                joined.filter(is_partial), key_col, _content_hash(docs), rank_col
            )
            joined = joined.filter(~is_partial).unionByName(ranked)
        # Ranks are consecutive within a sampling key, so each remainder modulo `n_rows` occurs exactly once.
        is_rounded_up = (col(prob_col) > 0) & (
            col(rank_col) % col(n_rows_col) < col(n_up_col)
        )
        copies = coalesce(col(base_col), lit(0)) + when(is_rounded_up, 1).otherwise(0)
        output_cols = {
            "copies": copies,
            "source_size": col(total_col),
            "target": col(target_col),
        }
        return joined.withColumns(output_cols).drop(*temp_cols)


def source_sizes(
    docs: DataFrame, size: str, source: str = "source", max_sources: int = 100_000
) -> dict[Source, int]:
    """Return the total size per source, sorted by code point with null last. Raises if `max_sources` is exceeded."""
    totals = (
        docs.groupBy(col(source).cast("string"))
        .agg(F.sum(_size(size)))
        .limit(max_sources + 1)
        .collect()
    )
    if len(totals) > max_sources:
        raise ValueError(f"The column {source} has more than {max_sources} sources")
    return dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))


def source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: float,
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, capping each source at `max_repeats` times its size and redistributing the excess.

    Sources without a positive weight get 0. If every source is capped, the targets sum to less than `total`.
    """
    caps = {source: Fraction(max_repeats) * size for source, size in sizes.items()}
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        targets[source] = min(
            caps[source], remaining_budget * positive_weights[source] / remaining_weight
        )
        remaining_budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def sample_mix(
    docs: DataFrame,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, Fraction],
    size: str,
    source: str = "source",
    doc_id: str = "doc_id",
    seed: int = 0,
    fan_in: int = 2048,
) -> Mix:
    """Sample each document's copy count: its source's target divided by its source's size, rounded down or up.

    Rounding runs as a tree reduction with about `fan_in` documents per node, so a large source is spread over many
    tasks. The result depends on `seed`, but not on row order or partitioning.

    Null is a valid source, and sources missing from `sizes` are excluded. Null or negative sizes count as 0, as for
    null or empty texts, and such documents are rounded down. Documents are never split, regardless of length. Rows with
    the same source, id and size, including null ids, count as separate documents: they are rounded up in proportion to
    the sampling rate, so even a heavily duplicated row cannot make a source miss its target.
    Other columns are ignored. Empty input returns an empty mix.
    """
    if fan_in < 2:
        raise ValueError("A node of the tree must combine at least two documents")
    spark, rate_rows = docs.sparkSession, []
    for key, source_size in sizes.items():
        base_copies, remainder = divmod(Fraction(targets[key]), source_size or 1)
        rate_rows.append(
            (
                key,
                source_size,
                float(targets[key]),
                base_copies,
                float(remainder / (source_size or 1)),
            )
        )
    rates = broadcast_if_small(
        create_local_df(spark, rate_rows, StructType.fromDDL(_RATES_SCHEMA))
    )

    source_name = col(source).cast("string")
    sampling_key = xxhash64(lit(seed), source, doc_id, _size(size))
    keyed_docs = docs.select(
        source_name.alias("source"),
        sampling_key.alias("ticket"),
        _size(size).alias("size"),
    )
    # Among duplicates, a known number of rows round up and at most one stays fractional, so only it enters the tree.
    candidates = (
        join_null_safe(keyed_docs, rates, ["source"])
        .filter("chance > 0 AND size > 0")
        .groupBy(
            "source",
            "ticket",
            "chance",
            (col("size") * _MASS_PER_UNIT).alias("capacity"),
        )
        .agg(count("*").alias("n_rows"))
        .withColumn("n_up", expr("floor(n_rows * chance)"))
        .withColumn("mass", expr("bigint(rint(capacity * (n_rows * chance - n_up)))"))
        .drop("chance")
    )
    with staging(spark) as stage:
        candidates = stage(candidates)
        round_up_counts = (
            candidates.filter("n_rows > 1 OR n_up > 0")
            .select("ticket", "n_up", "n_rows")
            .union(
                _round_in_tree(candidates, fan_in, stage).select(
                    "ticket", lit(1), lit(1)
                )
            )
            .groupBy("ticket")
            .agg(F.sum("n_up").alias("n_up"), F.max("n_rows").alias("n_rows"))
        )
        return Mix(
            rates,
            broadcast_if_small(round_up_counts.filter("n_up > 0")),
            source_name,
            sampling_key,
        )


def repeat_rows(docs: DataFrame, copies: str = "copies") -> DataFrame:
    """Build the mixed corpus by repeating each row the number of times given in its `copies` column."""
    temp_col = private_name()
    return docs.withColumn(
        temp_col, explode(array_repeat(lit(True), col(copies)))
    ).drop(temp_col)


def transfer_mass(
    masses: tuple[int, int], capacities: tuple[int, int], draw: float
) -> tuple[int, int]:
    """Transfer mass between two documents until one reaches 0 or capacity. Unbiased for `draw` uniform on [0, 1)."""
    first, second = masses
    gain = min(capacities[0] - first, second)
    loss = min(first, capacities[1] - second)
    delta = gain if draw * (gain + loss) < loss else -loss
    return first + delta, second - delta


def _round_in_tree(candidates: DataFrame, fan_in: int, stage: Stage) -> DataFrame:
    """Return the sampling keys that are rounded up. Each node passes at most one fractional document to its parent."""
    widths = candidates.groupBy(col("source").alias("counted")).agg(
        ceil(count("*") / fan_in).alias("width")
    )
    widths = broadcast_if_small(widths)
    max_width = widths.agg(F.max("width")).first()[0] or 1
    nodes = candidates.join(widths, col("source").eqNullSafe(col("counted"))).select(
        "source", pmod("ticket", "width").alias("node"), "ticket", "capacity", "mass"
    )
    is_full = expr("mass = capacity")
    is_fractional = expr("mass > 0 AND mass < capacity")
    rounded_up = []
    while True:
        draw = shiftrightunsigned(xxhash64("ticket", lit(len(rounded_up))), 11) / 2**53
        level = stage(
            nodes.withColumn("draw", draw)
            .groupBy("source", "node")
            .applyInArrow(_round_pairwise, nodes.schema)
        )
        rounded_up.append(level.filter(is_full))
        nodes = level.filter(is_fractional).withColumn(
            "node", expr(f"node div {fan_in}")
        )
        if max_width == 1:
            break
        max_width = math.ceil(max_width / fan_in)
    # A source's last fractional document cannot be paired, so round it in the direction closest to the target.
    rounded_up.append(nodes.filter("mass >= capacity - mass"))
    return reduce(DataFrame.unionByName, rounded_up).select("ticket")


def _round_pairwise(node: pa.Table) -> pa.Table:
    """Pair each document with the current pivot, largest first, so the remaining fractional one tends to be small."""
    node = node.sort_by([("capacity", "descending"), ("ticket", "ascending")])
    masses, capacities, draws = (
        node[name].to_pylist() for name in ("mass", "capacity", "draw")
    )
    pivot = 0
    for i in range(1, len(masses)):
        masses[pivot], masses[i] = transfer_mass(
            (masses[pivot], masses[i]), (capacities[pivot], capacities[i]), draws[i]
        )
        if masses[pivot] in (0, capacities[pivot]):
            pivot = i
    return node.drop_columns(["mass", "draw"]).append_column(
        "mass", pa.array(masses, pa.int64())
    )


def _rank_duplicates(
    duplicates: DataFrame, key_col: str, content_hash: Column, rank_col: str
) -> DataFrame:
    """Assign consecutive ranks within each key, in an order set by `content_hash`. Large groups span multiple tasks."""
    hash_col = private_name()
    row_id_col = private_name()
    with staging(duplicates.sparkSession) as stage:
        with_ids = stage(
            duplicates.withColumns(
                {hash_col: content_hash, row_id_col: monotonically_increasing_id()}
            )
        )
        hashed = with_ids.withColumn(hash_col, xxhash64(key_col, hash_col))
        return with_position(hashed, [key_col, hash_col, row_id_col], rank_col).drop(
            hash_col, row_id_col
        )


def _content_hash(docs: DataFrame) -> Column:
    return xxhash64(
        *(
            quoted(field.name)
            for field in docs.schema
            if isinstance(field.dataType, AtomicType)
        )
    )


def _size(size: str) -> Column:
    return greatest(col(size).cast("long"), lit(0))
