"""Build a globally sorted index of captures with an external merge sort.

Each task sorts its input into size-bounded runs, which are materialised. All runs are then split at the
same keys, and one task per key range merges the slices with a loser tree (Knuth, TAOCP 5.4.1).
Ranges are bounded in size, so a URL with very many captures can span several ranges.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from shoal.functions.sql import aliased_columns
from shoal.llm.batches import group_offsets, offsets_to_parent_indices
from shoal.llm.expressions import sanitize_text
from shoal.llm.key_ranges import KeyRanges
from shoal.operators.joins import lookup_join
from shoal.operators.staging import Sized, checkpoint, materialize

_ADDED_COLUMNS = ("url_key", "position", "capture_number")
_SCHEME_PATTERN = "(?:[^:/?#]*://)?"


def url_key(url: str) -> str:
    """The canonical sort key of a URL: `https://www.Example.org:443/a?b#c` becomes `org,example)/a?b`."""
    authority = (
        f"lower(regexp_extract({url}, '^{_SCHEME_PATTERN}(?:[^/?#]*@)?([^/?#]*)', 1))"
    )
    host = f"regexp_replace({authority}, '^www[.]|[.]?(:80|:443)?$', '')"
    path_and_query = f"regexp_extract({url}, '^{_SCHEME_PATTERN}[^/?#]*/?([^#]*)', 1)"
    return f"replace(concat(array_join(reverse(split({host}, '[.]')), ','), ')/', {path_and_query}), char(0), '%00')"


def build_capture_index(captures: DataFrame, run_bytes: int = 16 << 20) -> DataFrame:
    """Order captures by canonical `url` key, then by ISO `date`, then by `page_id`.

    Appends `url_key`, `position` (0-based, across the whole index) and `capture_number` (1-based, per URL).
    Each sorted run holds about `run_bytes`. A null URL or date is treated as empty, null ids sort first, and
    duplicate rows are adjacent. Existing columns with these names are replaced. Empty input produces
    an empty result.
    """
    captures = captures.drop(*_ADDED_COLUMNS)
    # Flip the sign bit so ids sort bytewise. The partition id suffix lets duplicate rows be split across ranges.
    sortable_id = (
        "coalesce(lpad(hex(bigint(page_id) ^ shiftleft(1L, 63)), 16, '0'), '')"
    )
    key_parts = [
        "url_key",
        "coalesce(string(row.date), '')",
        "id",
        "string(spark_partition_id())",
    ]
    keyed = captures.select(
        *aliased_columns(
            row="struct(*)", url_key=url_key(sanitize_text("url")), id=sortable_id
        )
    )
    keyed = keyed.selectExpr(
        "row", "url_key", f"binary(concat_ws(char(0), {', '.join(key_parts)})) AS key"
    )
    run_type = ArrayType(keyed.schema)

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, run_bytes):
            run = batch.sort_by("key").to_struct_array()
            yield pa.record_batch({"run": pa.ListArray.from_arrays([0, len(run)], run)})

    runs = materialize(
        keyed.mapInArrow(sort_runs, StructType().add("run", run_type)),
        captures="nvl(sum(size(run)), 0)",
    )
    ranges = KeyRanges.of(
        runs.frame.selectExpr("explode(run.key) AS key"), "key", runs.totals["captures"]
    )

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run.values for batch in batches for run in batch["run"]):
            offsets = np.r_[
                0,
                np.searchsorted(
                    run.field("key").to_numpy(zero_copy_only=False), ranges.cuts
                ),
                len(run),
            ]
            range_ids = np.flatnonzero(np.diff(offsets)).astype(np.int32)
            slices = pa.ListArray.from_arrays(np.unique(offsets).astype(np.int32), run)
            yield pa.record_batch({"range": range_ids, "run": slices})

    slices = runs.frame.mapInArrow(
        split_runs, StructType().add("range", "integer").add("run", run_type)
    )
    merged_schema = (
        keyed.drop("key")
        .schema.add("range", "integer")
        .add("place", "long")
        .add("number", "long")
    )
    merged = checkpoint(
        slices.repartitionById(len(ranges), "range").mapInArrow(
            _merge_range, merged_schema
        )
    )
    return lookup_join(
        merged, Sized(_compute_range_offsets(merged), len(ranges)), ["range"]
    ).selectExpr(
        "row.*",
        "url_key",
        "rows_before + place AS position",
        "number + if(number = place + 1, captures_before, 0) AS capture_number",
    )


def loser_tree_merge(runs: Sequence[Iterable[bytes]]) -> Iterator[int]:
    """Merge sorted runs, yielding the run index of each key in order. Ties resolve to the lowest index.

    Each internal node stores the loser of its comparison. When the winning run advances, only the
    nodes on its path to the root are re-evaluated, at one comparison per level.
    """
    cursors = [iter(run) for run in runs]
    n_runs = len(runs)

    def read_next(run_index: int) -> tuple[bool, bytes, int]:
        key = next(cursors[run_index], None)
        return key is None, key or b"", run_index

    winners = [None] * n_runs + [read_next(run_index) for run_index in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, _, run_index = winners[1] if n_runs else (True, b"", 0)
    while not exhausted:
        yield run_index
        winner = read_next(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
        exhausted, _, run_index = winner


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `target_bytes`. The last batch may be smaller."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= target_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the slices of one key range, numbering its rows overall (`place`) and per URL (`number`)."""
    if not (batches := list(filter(len, batches))):
        return
    slices = pa.concat_batches(batches)
    rows = pa.RecordBatch.from_struct_array(slices["run"].flatten())
    run_indices = np.fromiter(
        loser_tree_merge(
            [run.values.field("key").to_pylist() for run in slices["run"]]
        ),
        np.int64,
    )
    # Runs are stored contiguously and each is consumed in order, so a stable sort gives each row's merged position.
    positions = np.arange(len(rows))
    order = np.empty(len(rows), np.int64)
    order[np.argsort(run_indices, kind="stable")] = positions
    rows = rows.take(order)
    url_offsets = group_offsets(rows, ["url_key"])
    capture_numbers = (
        positions - url_offsets[offsets_to_parent_indices(url_offsets)] + 1
    )
    columns = [
        rows["row"],
        rows["url_key"],
        pa.repeat(slices["range"][0], len(rows)),
        positions,
        capture_numbers,
    ]
    yield pa.record_batch(columns, ["row", "url_key", "range", "place", "number"])


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Compute each range's `rows_before` and its first URL's `captures_before`. Collects one row per range."""
    aggregates = aliased_columns(
        rows="count(*)",
        first_url="min_by(xxhash64(url_key), place)",
        last_url="max_by(xxhash64(url_key), place)",
        last_number="max_by(number, place)",
    )
    offsets = []
    rows_before = 0
    previous_url = None
    previous_captures = 0
    for range_id, n_rows, first_url, last_url, last_number in sorted(
        merged.groupBy("range").agg(*aggregates).collect()
    ):
        captures_before = previous_captures if first_url == previous_url else 0
        offsets.append((range_id, rows_before, captures_before))
        rows_before = rows_before + n_rows
        previous_url = last_url
        previous_captures = last_number + (
            captures_before if last_number == n_rows else 0
        )
    columns = np.array(offsets, np.int64).reshape(-1, 3).T.copy()
    return merged.sparkSession.createDataFrame(
        pa.table(list(columns), ["range", "rows_before", "captures_before"])
    )
