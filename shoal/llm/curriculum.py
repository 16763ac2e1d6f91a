"""Mix sources according to target weights that change over the course of training.

Each source has a schedule: weights at evenly spaced time points, linearly interpolated. The integral of the
schedule determines how many words the source contributes, and the running integral gives its cumulative
demand at each point in time. A source's documents are shuffled and concatenated, once per epoch, and each
is placed at the time when the source's cumulative demand reaches the document's midpoint.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, get, lit, when

from shoal.functions.sql import double, aliased_columns, quote
from shoal.llm.expressions import (
    WORD_PATTERN,
    wrap_rows_in_struct,
    content_hash,
    let_expr,
)
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import with_row_numbers, with_running_aggregates
from shoal.operators.staging import Sized, materialize
from shoal.session import MAX_TASKS, task_count

# Approximate maximum number of words per range partition when sorting full documents.
WORDS_PER_PARTITION = 8_000_000

_JOIN_KEYS = ["_id", "_content"]


@dataclass(frozen=True)
class Curriculum:
    """Per-source sampling weight schedules and the overall word budget.

    Sources are sorted by code point, nulls last, and assigned `schedules` round-robin, unless overridden in
    `named_schedules`. All schedules must have the same number of weights, at least two. A total of `budget`
    times the corpus word count is allocated to the sources in proportion to their mean weights. Each source is
    capped at `max_epochs` times its word count; the excess is redistributed by weight until all caps are respected.
    """

    schedules: Sequence[Sequence[float]] = ((1, 1),)
    named_schedules: Mapping[str | None, Sequence[float]] = field(default_factory=dict)
    budget: float = 1.0
    max_epochs: int = 1

    def __post_init__(self):
        all_schedules = [*self.schedules, *self.named_schedules.values()]
        if (
            not self.schedules
            or self.phases < 1
            or any(len(weights) != self.phases + 1 for weights in all_schedules)
        ):
            raise ValueError(
                "All schedules need the same number of weights, at least two"
            )
        if not all(
            0 <= weight < math.inf for weights in all_schedules for weight in weights
        ):
            raise ValueError("Weights must be finite and not negative")
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "budget must not be negative, and max_epochs must be at least 1"
            )

    @property
    def phases(self) -> int:
        """The number of linear segments in a schedule."""
        return len(self.schedules[0]) - 1


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return one row per document, range-sorted by first position, with unsampled documents last.

    The columns are the id, `size` in words, `source_size`, the source's `target`, the words `taken`
    (including repeats), `source`, and `positions`: the word offset of each occurrence in the training run.
    Documents are never split, so a source misses its target by at most half a document. The result is deterministic.

    Null and empty texts have size 0 and are never sampled. Null is a valid source and a valid id. Rows with
    the same id, source and text each count, and are sampled together. Other columns are ignored, and empty
    input returns an empty result.
    """
    plan, total_words = _plan_positions(
        docs, curriculum, id_column, text_column, source_column
    )
    num_partitions = task_count(docs.sparkSession, plan.rows)
    partition_id = f"if(size(positions) = 0, {num_partitions} + pmod(_order, {num_partitions}), {_partition_id_expr('positions[0]', total_words, num_partitions)})"
    rows = plan.frame.selectExpr("*", "explode(sequence(1, _copies)) AS _copy")
    rows = rows.repartitionById(2 * num_partitions, expr(f"int({partition_id})"))
    return rows.sortWithinPartitions(get("positions", 0), "_order").selectExpr(
        f"_id AS {quote(id_column)}",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "positions",
    )


def mix_documents(
    docs: DataFrame,
    curriculum: Curriculum,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the rows of `docs` unchanged and in training order, once per position assigned by `plan_mix`.

    Partition i holds the i-th segment of the training run, and all partitions have roughly equal word counts.
    """
    plan, total_words = _plan_positions(
        docs, curriculum, id_column, text_column, source_column
    )
    occurrences = materialize(
        plan.frame.selectExpr(*_JOIN_KEYS, "explode(positions) AS _position")
    )
    rows = wrap_rows_in_struct(docs, **_row_keys(id_column, text_column, source_column))
    num_partitions = min(
        max(
            task_count(docs.sparkSession, occurrences.rows),
            math.ceil(total_words / WORDS_PER_PARTITION),
        ),
        MAX_TASKS,
    )
    mixed = lookup_join(rows, occurrences, _JOIN_KEYS, null_safe=True)
    mixed = mixed.repartitionById(
        num_partitions,
        expr(_partition_id_expr("_position", total_words, num_partitions)),
    )
    return mixed.sortWithinPartitions("_position", *_JOIN_KEYS).select("_row.*")


def _row_keys(id_column: str, text_column: str, source_column: str) -> dict[str, str]:
    return {
        "_id": quote(id_column),
        "_content": content_hash(text_column, source_column),
    }


def _partition_id_expr(position: str, total_words: float, num_partitions: int) -> str:
    """Build SQL mapping a position to its range partition. Positions are uniform by construction, so no sampling is needed."""
    return f"least(int({position} * {double(num_partitions / max(total_words, 1))}), {num_partitions - 1})"


def _plan_positions(
    docs: DataFrame,
    curriculum: Curriculum,
    id_column: str,
    text_column: str,
    source_column: str,
) -> tuple[Sized, float]:
    """Compute the `positions` of each distinct row and the total word count of the training run."""
    word_count = f"bigint(coalesce(regexp_count(string({quote(text_column)}), {WORD_PATTERN}), 0))"
    keys = _row_keys(id_column, text_column, source_column)
    doc_sizes = docs.select(
        *aliased_columns(
            **keys, source=f"string({quote(source_column)})", size=word_count
        )
    )
    doc_sizes = doc_sizes.groupBy(*doc_sizes.columns).agg(
        *aliased_columns(_copies="count(*)")
    )
    doc_sizes = materialize(
        doc_sizes.selectExpr(
            "*", "size * _copies AS _words", "xxhash64(_id, _content) AS _order"
        )
    )
    sources = _compute_source_targets(doc_sizes.frame, curriculum)

    # The position at a given time is the cumulative demand of all sources up to that time.
    rates = [rate or 0.0 for rate in sources.totals["rates"]]
    cumulative_demand = list(
        accumulate(
            ((start_rate + end_rate) / 2 for start_rate, end_rate in pairwise(rates)),
            initial=0.0,
        )
    )
    rates_array, demand_array = (
        f"array({', '.join(map(double, values))})"
        for values in (rates, cumulative_demand)
    )

    # Within a phase, demand is quadratic in time. This form of the quadratic formula also handles the linear case.
    remaining = "(middle - _due[phase])"
    start_rate = "_rates[phase]"
    end_rate = "_rates[phase + 1]"
    sqrt_discriminant = f"sqrt(greatest({start_rate} * {start_rate} + 2 * ({end_rate} - {start_rate}) * {remaining}, 0))"
    phase_fraction = (
        f"coalesce(try_divide(2 * {remaining}, {start_rate} + {sqrt_discriminant}), 0)"
    )
    mean_rate = f"{rates_array}[phase] * (1 - moment / 2) + {rates_array}[phase + 1] * moment / 2"
    position = let_expr(
        "moment", phase_fraction, f"{demand_array}[phase] + moment * ({mean_rate})"
    )
    position = let_expr(
        "phase", "size(filter(_due, due -> due <= middle)) - 1", position
    )

    epochs = f"sequence(0, {curriculum.max_epochs - 1})"
    midpoints = (
        f"transform({epochs}, epoch -> epoch * source_size + _through - _words / 2)"
    )
    positions = f"transform(filter({midpoints}, middle -> size > 0 AND middle < target), middle -> {position})"
    with_offsets = with_running_aggregates(
        doc_sizes, ["_order", *_JOIN_KEYS], {"_through": "_words"}, ["source"]
    )
    with_offsets = lookup_join(
        with_offsets, sources, ["source"], null_safe=True, like=doc_sizes.frame
    ).withColumns(
        {
            "_rates": array(*(f"_rate{i}" for i in range(curriculum.phases + 1))),
            "_due": array(*(f"_due{i}" for i in range(curriculum.phases))),
        }
    )
    return (
        doc_sizes.derive(
            with_offsets.select("*", *aliased_columns(positions=positions))
        ),
        cumulative_demand[-1],
    )


def _compute_source_targets(doc_sizes: DataFrame, curriculum: Curriculum) -> Sized:
    """Compute each source's `target`, and its `_rate` (words per phase) and `_due` (cumulative words) at phase boundaries."""
    phases = range(curriculum.phases)
    sources = doc_sizes.groupBy("source").agg(
        *aliased_columns(source_size="sum(_words)", _last="source IS NULL")
    )
    sources = with_row_numbers(
        materialize(sources), ["_last", "source"], "_rank"
    ).withColumn("_weights", _schedule_weights(curriculum))
    integrals = list(
        accumulate(
            (f" + (_weights[{i}] + _weights[{i + 1}]) / 2" for i in phases),
            initial="0D",
        )
    )
    sources = sources.select(
        "*",
        *aliased_columns(
            _weight=integrals[-1],
            _most=f"{double(curriculum.max_epochs)} * source_size",
        ),
    )
    sources = materialize(sources, words="coalesce(sum(source_size), 0)")

    words_per_weight = _solve_words_per_weight(
        sources.frame, curriculum.budget * sources.totals["words"]
    )
    demand = sources.frame.select(
        "source",
        "source_size",
        *aliased_columns(
            target=f"least({double(words_per_weight)} * _weight, _most)",
            _scale="coalesce(try_divide(target, _weight), 0)",
            **{
                f"_rate{i}": f"_scale * _weights[{i}]"
                for i in range(curriculum.phases + 1)
            },
            **{f"_due{i}": f"_scale * ({integrals[i]})" for i in phases},
        ),
    )
    # Sum as decimals so that the result does not depend on row order.
    total_rates = [
        f"double(sum(CAST(_rate{i} AS decimal(28, 6))))"
        for i in range(curriculum.phases + 1)
    ]
    return materialize(demand, rates=f"array({', '.join(total_rates)})")


def _schedule_weights(curriculum: Curriculum) -> Column:
    """Return a column that selects each source's schedule weights by its `source` name and `_rank`."""

    def to_literal(weights: Sequence[float]) -> Column:
        return lit([float(weight) for weight in weights])

    round_robin = array(*map(to_literal, curriculum.schedules))[
        (col("_rank") % len(curriculum.schedules)).cast("int")
    ]
    overrides = [
        when(col("source").eqNullSafe(name), to_literal(weights))
        for name, weights in curriculum.named_schedules.items()
    ]
    return coalesce(*overrides, round_robin)


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight at which the targets sum to the budget, or all sources are capped."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = f"_most <= {double(words_per_weight)} * _weight"
        num_capped, capped_words, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(if({is_capped}, _most, 0))",
            f"sum(if({is_capped}, 0, _weight))",
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
