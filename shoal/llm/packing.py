"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Packing is planned from a histogram of piece lengths, whose size is bounded by the capacity regardless of
the row count. The plan is a list of slots ordered by length. Pieces are ranked by length in parallel,
and the n-th piece is assigned to the n-th slot, so no space is wasted at partition boundaries.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoal.errors import DataError
from shoal.functions.sql import aliased_columns, quote
from shoal.llm.batches import lengths_to_offsets
from shoal.llm.bin_patterns import pack_histogram
from shoal.llm.expressions import wrap_rows_in_struct, content_hash
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import with_row_numbers, with_running_aggregates
from shoal.operators.staging import Sized, materialize
from shoal.session import task_count, task_rows

_RUN_COLUMNS = (
    "_length",
    "first_sequence",
    "first_offset",
    "per_sequence",
    "sequences",
    "first_slot",
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    keys: Sequence[str] = ("doc_id", "piece"),
    stretch: str | None = None,
) -> DataFrame:
    """Pack rows by `length`, appending a zero-based `sequence_id` and an `offset` (contiguous from 0 per sequence).

    Dominant sets are fixed first (Martello-Toth reduction) and the rest is packed by best-fit decreasing.
    `stretch` is an optional grouping column, such as a curriculum phase. Only pieces with the same value
    share a sequence, and sequences are numbered in order of that value, nulls first.

    Ties in length are broken by a hash of `keys`, so reruns are deterministic. Duplicate rows and null keys
    are packed normally. A length that is null or outside 1 to `capacity` raises `DataError`. Existing
    `sequence_id` and `offset` columns are replaced, and empty input returns an empty result.
    """
    sort_exprs = {
        "_stretch": quote(stretch) if stretch else "0",
        "_length": "bigint(length)",
        "_order": content_hash(*keys),
        "_copy": "monotonically_increasing_id()",
    }
    staged = materialize(
        wrap_rows_in_struct(pieces, **sort_exprs),
        fitting=f"count_if(_length BETWEEN 1 AND {capacity})",
    )
    if invalid_count := staged.rows - staged.totals["fitting"]:
        raise DataError(
            f"{invalid_count} pieces do not have a length from 1 to {capacity}"
        )

    packed = with_row_numbers(staged, list(sort_exprs), "_slot").join(
        _compute_slots(staged, capacity), "_slot"
    )
    passthrough_columns = [
        f"_row.{quote(column)}"
        for column in pieces.columns
        if column.lower() not in ("sequence_id", "offset")
    ]
    return packed.select(*passthrough_columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its concatenated `ids` and the `piece_lengths` for an attention mask."""
    sequences = packed.groupBy("sequence_id").agg(
        *aliased_columns(pieces="sort_array(collect_list(struct(offset, length, ids)))")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
        "pieces.length AS piece_lengths",
    )


def _compute_slots(pieces: Sized, capacity: int) -> DataFrame:
    """Map each `_slot` to its `sequence_id` and `offset`. Slots are ordered by `_stretch`, then by length."""
    spark = pieces.frame.sparkSession
    histograms = pieces.frame.groupBy("_stretch", "_length").count()
    schema = ", ".join(
        [
            f"_stretch {histograms.dtypes[0][1]}",
            *(f"{column} bigint" for column in _RUN_COLUMNS),
        ]
    )
    runs = materialize(
        histograms.groupBy("_stretch").applyInArrow(
            lambda counts: _plan_slot_runs(counts, capacity), schema
        )
    ).frame

    size_aggs = aliased_columns(
        all_sequences="max(first_sequence + sequences)",
        all_slots="sum(per_sequence * sequences)",
    )
    group_sizes = materialize(runs.groupBy("_stretch").agg(*size_aggs))
    running_totals = with_running_aggregates(
        group_sizes,
        ["_stretch"],
        {"sequences_through": "all_sequences", "slots_through": "all_slots"},
    )
    runs = lookup_join(
        runs, group_sizes.derive(running_totals), ["_stretch"], null_safe=True
    )

    # One run can contain most of the slots, so chunk and repartition the runs before exploding them to avoid skew.
    last_index = "per_sequence * sequences - 1"
    chunk_size = max(task_rows(spark, pieces.rows) // 8, 1)
    chunks = runs.selectExpr(
        "*", f"explode(sequence(0, {last_index}, {chunk_size})) AS chunk"
    )
    chunks = chunks.repartition(
        task_count(spark, pieces.rows), "_stretch", "first_slot", "chunk"
    )
    slots = chunks.selectExpr(
        "*",
        f"explode(sequence(chunk, least(chunk + {chunk_size - 1}, {last_index}))) AS n",
    ).selectExpr(
        "slots_through - all_slots + first_slot + n AS _slot",
        "sequences_through - all_sequences + first_sequence + n div per_sequence AS sequence_id",
        "first_offset + n % per_sequence * _length AS offset",
    )
    # Spark underestimates the size from the few pre-explode rows, so force a sort-merge join to prevent a broadcast.
    return slots.hint("merge")


def _plan_slot_runs(histogram: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one length histogram, returning a run of consecutive slots for each length in each pattern."""
    counts = np.zeros(capacity + 1, np.int64)
    runs = []
    num_sequences = 0
    counts[histogram["_length"].to_numpy()] = histogram["count"].to_numpy()
    for pattern in pack_histogram(counts):
        offset = 0
        for length, count in pattern.contents:
            runs.append((length, num_sequences, offset, count, pattern.bins))
            offset += length * count
        num_sequences += pattern.bins
    *_, per_sequence, bins = columns = np.array(sorted(runs), np.int64).T.copy()
    stretch = pa.repeat(histogram["_stretch"][0], len(runs))
    first_slots = lengths_to_offsets(per_sequence * bins)[:-1]
    return pa.table([stretch, *columns, first_slots], ["_stretch", *_RUN_COLUMNS])
