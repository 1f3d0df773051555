"""Mix sources into a single training order with proportions that vary over the run.

A *schedule* gives a source's weight at evenly spaced points from the start of training to the end,
with linear interpolation between them. Its integral is the source's overall weight, and its
normalized cumulative integral is the share of the source's target consumed so far. Inverting that
function gives the training progress at which each document is scheduled.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from halfstar.llm.expressions import (
    document_key,
    running_sums,
    text_or_empty,
    word_count,
)
from halfstar.llm.ordering import with_offset
from halfstar.operators.joins import join_lookup
from halfstar.sources.scratch import materialize, tidy

# Minimum width of a range partition, in words, to avoid creating tiny partitions.
MIN_RANGE_WORDS = 1 << 20


class TrainingMix(NamedTuple):
    """A planned training run.

    Attributes:
        documents: One row per input row: ``doc_id``, ``source``, ``size`` in words, the source's
            ``source_size`` and ``target``, ``taken`` (words sampled, including repeats), and
            ``first_position`` (null if the document is not sampled).
        placements: One row per occurrence of a document: its key ``doc``, the zero-based ``epoch``,
            ``moment`` (training progress from 0 to 1), and ``position`` (word offset in the run).
    """

    documents: DataFrame
    placements: DataFrame


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source", col("source").isNull().alias("unnamed")).distinct()
    ranked = with_offset(
        materialize(sources), "rank", lit(1), [], ["unnamed", "source"]
    )
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return ranked.select(
        "source", schedule_array[col("rank") % len(schedules)].alias("schedule")
    )


@tidy
def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> TrainingMix:
    """Compute how many times each document is sampled and its positions in the training run.

    The total budget, ``volume`` times the corpus word count, is allocated to sources by overall
    weight. Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed to the other sources. Each source's documents get a new seeded shuffle per epoch,
    and sampling stops within half a document of the target.

    Args:
        docs: ``doc_id``, ``text`` and ``source``. Other columns are ignored.
        schedules: One row per ``source`` with its ``schedule``, an array of non-negative weights.
            Sources with a missing or all-zero schedule are excluded.

    A null source is treated as a regular source. Texts that are null or have no words get size 0
    and are never sampled; long texts are never truncated. Every row is a separate document, even if
    its id is null or duplicated. Ties are broken by id and text, so the result is deterministic.
    Empty input produces an empty mix.
    """
    sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            document_key("source").alias("doc"),
            "source",
            word_count(text_or_empty()).alias("size"),
        )
    )
    sources = _compute_source_targets(sizes, schedules, volume, max_epochs)
    with_targets = join_lookup(
        sizes, sources.select("source", "source_size", "target"), "source"
    )

    n_epochs = ceil(col("target") / col("source_size")).cast("int")
    doc_epochs = materialize(
        with_targets.filter((col("size") > 0) & (col("target") > 0))
        .select(*sizes.columns, explode(sequence(lit(0), n_epochs - 1)).alias("epoch"))
        .withColumn("ticket", xxhash64(lit(seed), "epoch", "doc"))
    )
    offsets = with_offset(
        doc_epochs, "before", col("size"), ["source"], ["epoch", "ticket", "row"]
    )
    midpoint = col("before") + col("size") / 2
    scheduled = materialize(
        join_lookup(materialize(offsets), sources, "source")
        .filter(midpoint < col("target"))
        .select(
            *doc_epochs.columns,
            _progress_at_share(midpoint / col("target")).alias("moment"),
        )
    )
    placements = with_offset(
        scheduled, "position", col("size"), [], ["moment", "ticket", "row"]
    )
    placements = materialize(placements)

    usage_stats = placements.groupBy("row").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    documents = with_targets.join(usage_stats, "row", "left").select(
        "doc.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "first_position",
    )
    return TrainingMix(
        documents, placements.select("doc", "epoch", "moment", "position")
    )


def order_for_training(docs: DataFrame, mix: TrainingMix) -> DataFrame:
    """Return one row of ``docs`` per placement, range-partitioned and sorted by position.

    Rows with the same id, text and source are interchangeable. Positions are word offsets, so
    equal-width ranges hold equal amounts of text and partition boundaries need no sampling.
    """
    n_positions = (mix.placements.agg(F.max("position")).first()[0] or 0) + 1
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = max(math.ceil(n_positions / n_partitions), MIN_RANGE_WORDS)

    # Cast to the stored key's exact type so the join reuses the deduplication shuffle.
    join_key = document_key("source").cast(mix.placements.schema["doc"].dataType)
    keyed_docs = docs.select(join_key.alias("doc"), struct("*").alias("whole"))
    joined = keyed_docs.dropDuplicates(["doc"]).join(mix.placements, "doc")
    partitioned = joined.repartitionById(
        math.ceil(n_positions / width), expr(f"int(position div {width})")
    )
    return partitioned.sortWithinPartitions("position").select("whole.*")


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, schedule, cumulative ``demand`` per segment, and target."""
    raw = col("schedule").cast("array<double>")
    knots = when(size(raw) == 1, concat(raw, raw)).otherwise(raw)
    schedules = schedules.filter(size(raw) > 0).select(
        "source", knots.alias("schedule")
    )
    schedule = col("schedule")
    n_segments = size("schedule") - 1
    areas = zip_with(
        F.slice(schedule, 1, n_segments),
        F.slice(schedule, 2, n_segments),
        lambda a, b: (a + b) / 2,
    )
    schedules = materialize(schedules.withColumn("demand", running_sums(areas)))

    source_sizes = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(join_lookup(source_sizes, schedules, "source"))
    weight = coalesce(element_at("demand", -1) / n_segments, lit(0.0))
    cap = (max_epochs * col("source_size")).cast("double")

    # Redistribute the excess from capped sources, raising the rate until no new source hits its cap.
    rate, n_capped = 0.0, None
    while True:
        is_capped = rate * weight > cap
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum(
                volume * col("source_size") - when(is_capped, cap).otherwise(0)
            ).alias("left"),
            F.sum(when(~is_capped, weight)).alias("weight"),
        ).first()
        if stats["n_full"] == n_capped or not stats["weight"]:
            break
        rate = max(rate, stats["left"] / stats["weight"])
        n_capped = stats["n_full"]
    return sources.withColumn("target", least(rate * weight, cap))


def _progress_at_share(share: Column) -> Column:
    """Return the training progress at which a source reaches ``share`` of its target (0 < share < 1)."""
    demand = col("demand")
    schedule = col("schedule")
    target_demand = share * element_at(demand, -1)
    segment = size(F.filter(demand, lambda cumulative: cumulative < target_demand))
    residual = target_demand - coalesce(get(demand, segment - 1), lit(0.0))
    start = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    # Solve start * x + slope * x ** 2 / 2 = residual, in a form that is also valid for zero slope.
    x = (
        2
        * residual
        / (start + sqrt(greatest(start * start + 2 * slope * residual, lit(0.0))))
    )
    return (segment + x) / size(demand)
