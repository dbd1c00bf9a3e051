"""Source mixing to target weights using pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

A source's sampling rate, its target divided by its size, is the expected number of copies per document, e.g. 1.4.
Every document gets the integer part, and the fractional parts are rounded in pairs: expected size (mass) is
transferred between two documents with unbiased probabilities until one has either a full extra copy or none. Total
mass is conserved, so a source deviates from its target by at most half the size of the last remaining document,
far less than with independent sampling.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from countyweave.llm.bloom import build_bloom_filter
from countyweave.llm.records import (
    WHITESPACE_CHARS,
    nest_row,
    text_or_empty,
    unnest_row,
    uniform,
)
from countyweave.operators.frames import union_by_name
from countyweave.operators.ordering import with_row_numbers
from countyweave.operators.skew import salted_join
from countyweave.storage.scratch import materialize, tidies_up

# Approximate number of inputs (documents, or residuals from the previous level) per reduction tree node.
FAN_IN = 128

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


class _SamplingPlan(NamedTuple):
    sized: DataFrame
    quotas: DataFrame
    raised: DataFrame


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Assign weights by source name, defaulting to ``others``. The ``None`` key matches null sources."""
    map_args = [
        lit(arg)
        for name, weight in weights.items()
        if name is not None
        for arg in (name, float(weight))
    ]
    mapped_weight = try_element_at(
        create_map(map_args).cast("map<string,double>"), col("source")
    )
    weight = when(isnull("source"), weights.get(None)).otherwise(mapped_weight)
    return lambda sources: sources.withColumn("weight", coalesce(weight, lit(others)))


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_numbers(sources, [], [asc_nulls_last("source")])
        cycle_idx = ((col("position") - 1) % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", get(lit([float(weight) for weight in cycle]), cycle_idx)
        )

    return assign_weights


def word_count() -> Column:
    """Count the words in a document's text, returning 0 for null text."""
    return regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+"))


@tidies_up
def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    A budget of ``share`` times the corpus size is allocated to sources by weight. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed to the other sources. ``size`` defaults
    to the word count. The result is deterministic for given rows and ``seed``, regardless of order or partitioning.

    Null is treated as a separate source. Null or negative sizes and weights count as 0, and documents of size 0 are
    never rounded up. Rows with the same source and id, including duplicates and null ids, form one sampling unit and
    get the same copy count. Empty input returns no rows. Other columns are ignored.
    """
    plan = _build_sampling_plan(docs, weighting, size, share, max_copies, seed)
    return _with_copy_counts(plan.sized, plan).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


@tidies_up
def mix(
    docs: DataFrame,
    weighting: Weighting,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus using the copy counts from :func:`plan_mix`, preserving all columns."""
    plan = _build_sampling_plan(docs, weighting, size, share, max_copies, seed)
    with_copies = _with_copy_counts(nest_row(docs, *_sampling_keys(seed)), plan)
    return unnest_row(
        with_copies.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def _sampling_keys(seed: int) -> list[Column]:
    """Return ``pool``, a non-null join key for the source, and ``unit``, a seeded hash of the document id."""
    source_key = coalesce(concat(lit("="), "source"), lit(""))
    return [
        source_key.alias("pool"),
        xxhash64(lit(seed), col("doc_id").cast("long")).alias("unit"),
    ]


def _build_sampling_plan(
    docs: DataFrame,
    weighting: Weighting,
    size: Column | None,
    share: float,
    max_copies: int,
    seed: int,
) -> _SamplingPlan:
    if share < 0 or max_copies < 1:
        raise ValueError(
            "The share must not be negative, and at least one copy must be allowed."
        )
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    doc_sizes = materialize(
        docs.select("doc_id", "source", size.alias("size"), *_sampling_keys(seed)),
        "sizes",
    )
    aggregations = F.sum("size").alias("source_size"), ceil(count("*") / FAN_IN).alias(
        "leaves"
    )
    sources = weighting(doc_sizes.groupBy("pool", "source").agg(*aggregations))
    sources = materialize(
        sources.selectExpr(
            "pool", "source_size", "leaves", "greatest(weight, 0D) weight"
        ),
        "sources",
    )
    quotas = _with_targets(sources, share, max_copies).selectExpr(
        "pool",
        "source_size",
        "leaves",
        "target",
        "coalesce(try_divide(target, source_size), 0D) AS rate",
    )
    return _SamplingPlan(doc_sizes, quotas, _select_rounded_up_units(doc_sizes, quotas))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate targets by water-filling: raise the size per unit weight until uncapped sources absorb the remainder."""
    cap = col("source_size").cast("double") * max_copies
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= col("weight") * scale
        aggregations = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        )
        num_capped, capped_size, uncapped_weight = sources.agg(*aggregations).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, col("weight") * scale))
        scale = max(scale, (budget - (capped_size or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _select_rounded_up_units(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Select the sampling units that get one extra copy beyond the integer part of their rate."""
    units = (
        doc_sizes.filter("size > 0")
        .groupBy("pool", "unit")
        .agg(F.sum("size").alias("size"))
    )
    candidates = salted_join(units, quotas.filter("rate % 1 > 0"), ["pool"]).selectExpr(
        "pool",
        "pmod(unit, leaves) AS node",
        "struct(size, unit, size * (rate % 1) AS mass) AS entrant",
    )
    num_nodes = quotas.agg(F.max("leaves")).first()[0] or 1
    levels = []
    while True:
        levels.append(materialize(_run_pivotal_sampling(candidates), "rounding"))
        if num_nodes == 1:
            break
        candidates = levels[-1].selectExpr(
            "pool", f"node div {FAN_IN} AS node", "holder AS entrant"
        )
        num_nodes = math.ceil(num_nodes / FAN_IN)
    selected_residuals = (
        levels[-1]
        .filter("holder.mass * 2 >= holder.size")
        .select("holder.unit", "pool")
    )
    selected_by_level = [
        level.select(explode("raised").alias("unit"), "pool") for level in levels
    ]
    return materialize(
        union_by_name([*selected_by_level, selected_residuals]).withColumn(
            "extra", lit(1)
        ),
        "rounded-up",
    )


def _run_pivotal_sampling(candidates: DataFrame) -> DataFrame:
    """Return each tree node's rounded-up units (``raised``) and the unit with the residual mass (``holder``).

    Units are processed in descending size order, so the residual tends to end up on a small document.
    """
    grouped = candidates.groupBy("pool", "node").agg(
        sort_array(collect_list("entrant"), asc=False).alias("line")
    )
    initial_state = expr(
        "struct(line[0] AS holder, CAST(array() AS array<long>) AS raised)"
    )
    final_state = aggregate(
        F.slice("line", 2, F.size("line")), initial_state, _pivotal_step
    )
    return grouped.select("pool", "node", final_state.alias("outcome")).select(
        "pool", "node", "outcome.*"
    )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Transfer mass between two units until one is rounded up or down. The other carries the residual forward."""
    pivot = state.holder
    total_mass = pivot.mass + challenger.mass
    gain = least(pivot["size"] - pivot.mass, challenger.mass)
    loss = least(pivot.mass, challenger["size"] - challenger.mass)

    def build_state(next_pivot: Column, residual: Column, rounded_up: Column) -> Column:
        return struct(
            next_pivot.withField("mass", residual).alias("holder"),
            rounded_up.alias("raised"),
        )

    def transfer_mass(donor: Column, recipient: Column) -> Column:
        rounded_up_state = build_state(
            donor,
            total_mass - recipient["size"],
            array_append(state.raised, recipient.unit),
        )
        return when(total_mass >= recipient["size"], rounded_up_state).otherwise(
            build_state(recipient, total_mass, state.raised)
        )

    pivot_receives = uniform(pivot.unit, challenger.unit) * (gain + loss) < loss
    return when(pivot_receives, transfer_mass(challenger, pivot)).otherwise(
        transfer_mass(pivot, challenger)
    )


def _with_copy_counts(df: DataFrame, plan: _SamplingPlan) -> DataFrame:
    """Add the ``copies`` column, shuffling only the rows that may be rounded up.

    The set of rounded-up units grows with the corpus, so it is never broadcast.
    """
    with_rates = salted_join(df, plan.quotas, ["pool"])
    rounded_down, candidates = build_bloom_filter(plan.raised, "unit").split(
        with_rates, "unit"
    )
    joined = candidates.join(plan.raised.hint("shuffle_hash"), ["unit", "pool"], "left")
    return union_by_name([joined, rounded_down]).withColumn(
        "copies", expr("int(floor(rate)) + coalesce(extra, 0)")
    )
