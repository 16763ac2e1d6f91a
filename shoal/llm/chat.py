r"""Format chat transcripts as training text with a loss mask, using vectorised operations.

Each turn is rendered as `<|im_start|>role\ntext<|im_end|>\n`. Text is escaped by inserting one backslash
between `<` and `|`, even if backslashes are already there, and roles are percent-encoded. Content therefore
cannot be mistaken for a marker, ordinary text is unchanged, and turns round-trip exactly.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoal.functions.arrow import to_list_array
from shoal.functions.sql import aliased_columns
from shoal.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_bytes_and_offsets,
    rebatch_by_group,
)
from shoal.llm.expressions import sanitize_text

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Scatter indices take eight bytes per byte copied, so copy in blocks of this size to bound memory use.
SCATTER_BYTES = 1 << 20

_TURN_PATTERN = r"r'(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n'"
_PART_SCHEMA = "part bigint, chunk int, n_turns bigint, text string, loss_spans array<struct<start: int, length: int>>"
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_chats(
    turns: DataFrame,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = 4096,
    chunk_bytes: int = 32 << 20,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as training text, typically one row per conversation.

    The result has `conv_id`, `part`, `chunk`, `n_turns`, the formatted `text`, and `loss_spans`: the
    0-based `start` and `length`, in UTF-8 bytes, of each message from `trained_roles`. Very long
    conversations span several rows, ordered by `part` and `chunk`. A part is the unit of work and covers
    `part_turns` turn numbers; it is split into chunks if it exceeds `chunk_bytes`.

    Turns are ordered by `turn` (nulls last), with ties broken by role and text. Null roles and texts become
    empty strings, duplicate rows are kept as separate turns, and rows with a null `conv_id` form one
    conversation. Other columns are ignored. Empty input produces an empty result.
    """
    df = turns.select(
        "conv_id",
        "turn",
        *aliased_columns(
            part=f"coalesce(bigint(turn) div {part_turns}, {2**63 - 1})",
            role=sanitize_text("role"),
            text=sanitize_text("text"),
        ),
    )
    df = df.repartition("conv_id", "part")
    df = df.sortWithinPartitions(
        "conv_id", "part", asc_nulls_last("turn"), "role", "text"
    ).select(
        "conv_id",
        "part",
        col("role").isin(*trained_roles).alias("trained"),
        *aliased_columns(
            role="url_encode(role)",
            text=r"regexp_replace(text, r'<(\\*+)\|', r'<\\$1|')",
        ),
    )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_part, last_chunk = None, 0
        for batch, offsets in rebatch_by_group(
            batches, ["conv_id", "part"], chunk_bytes
        ):
            parts = batch.select(["conv_id", "part"]).take(offsets[:-1])
            chunks = np.zeros(len(parts), np.int32)
            chunks[0] = last_chunk + 1 if parts[:1].to_pylist() == last_part else 0
            last_part = parts[-1:].to_pylist()
            last_chunk = chunks[-1]
            columns = [
                *parts.columns,
                chunks,
                np.diff(offsets),
                *_assemble_turns(batch, offsets),
            ]
            yield pa.record_batch(
                columns, ["conv_id", "part", "chunk", "n_turns", "text", "loss_spans"]
            )

    return df.mapInArrow(format_batches, f"{_id_field(turns)}, {_PART_SCHEMA}")


def parse_chats(formatted: DataFrame) -> DataFrame:
    """Append `turns` (role and text) and `trained_texts`, parsed using only `text` and `loss_spans`."""
    roles, texts = (
        f"regexp_extract_all(text, {_TURN_PATTERN}, {group})" for group in (1, 2)
    )
    turn = f"struct(url_decode(role) AS role, {_unescape('escaped')} AS text)"
    span_text = "string(substring(binary(text), span.start + 1, span.length))"
    return formatted.withColumns(
        {
            "turns": expr(f"zip_with({roles}, {texts}, (role, escaped) -> {turn})"),
            "trained_texts": expr(
                f"transform(loss_spans, span -> {_unescape(span_text)})"
            ),
        }
    )


def compute_chat_digests(formatted: DataFrame) -> DataFrame:
    r"""Compute per-conversation digests from the output of `format_chats`, for validation against the source.

    `turns_sha256` covers role, `\n`, text, `\n` for each of the `n_turns` turns. `loss_chars` and `loss_sha256`
    cover the unescaped text in the loss spans. `formatted_chars` is the length of the formatted text.
    Hashing is order-dependent, so a conversation's parts are streamed sequentially through a single task.
    """
    parts = parse_chats(formatted).selectExpr(
        "conv_id",
        "part",
        "chunk",
        "size(turns) AS n_turns",
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS plain",
        "array_join(trained_texts, '') AS trained",
        "length(text) AS formatted_chars",
    )
    parts = (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "chunk")
        .drop("part", "chunk")
    )
    schema = StructType.fromDDL(f"{_id_field(formatted)}, {_DIGEST_SCHEMA}")
    return parts.mapInArrow(
        partial(_digest_batches, schema=to_arrow_schema(schema)), schema
    )


def _id_field(df: DataFrame) -> str:
    return f"conv_id {df.select('conv_id').dtypes[0][1]}"


def _unescape(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\(\\*+)\|', '<$1|')"


def _assemble_turns(
    turns: pa.RecordBatch, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Build the text and loss spans for each group of turns. Each turn occupies five segments of a shared buffer."""
    (roles, role_offsets), (texts, text_offsets) = get_bytes_and_offsets(
        turns["role"]
    ), get_bytes_and_offsets(turns["text"])
    markers = {0: TURN_START.encode(), 2: b"\n", 4: TURN_END.encode()}
    lengths = np.empty((len(turns), 5), np.int64)
    lengths[:, list(markers)] = [len(marker) for marker in markers.values()]
    lengths[:, 1], lengths[:, 3] = np.diff(role_offsets), np.diff(text_offsets)
    segment_offsets = lengths_to_offsets(lengths.ravel())
    starts = segment_offsets[:-1].reshape(-1, 5)
    output_offsets = segment_offsets[5 * offsets]

    buffer = pa.allocate_buffer(segment_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for segment, marker in markers.items():
        output[starts[:, segment, None] + np.arange(len(marker))] = np.frombuffer(
            marker, np.uint8
        )
    _scatter(output, starts[:, 1], roles, role_offsets)
    _scatter(output, starts[:, 3], texts, text_offsets)
    formatted = pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(output_offsets), buffer],
    )

    trained = np.flatnonzero(turns["trained"])
    group_indices = offsets_to_parent_indices(offsets)[trained]
    fields = [
        (starts[trained, 3] - output_offsets[group_indices]).astype(np.int32),
        lengths[trained, 3].astype(np.int32),
    ]
    spans = to_list_array(
        group_indices,
        pa.StructArray.from_arrays(fields, ["start", "length"]),
        len(formatted),
    )
    return formatted.cast(pa.string()), spans


def _scatter(
    output: np.ndarray, starts: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> None:
    """Copy the values delimited by `offsets` in `data` to the corresponding `starts` in `output`."""
    shifts = starts - offsets[:-1]
    for low in range(0, len(data), SCATTER_BYTES):
        high = min(low + SCATTER_BYTES, len(data))
        output[
            np.arange(low, high) + np.repeat(shifts, np.diff(offsets.clip(low, high)))
        ] = data[low:high]


def _digest_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for part in zip(*batch.to_pydict().values(), strict=True)
    )
    digests = (
        _conversation_digest(*conversation)
        for conversation in groupby(parts, itemgetter(0))
    )
    while rows := list(islice(digests, 10_000)):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _conversation_digest(conv_id: object, parts: Iterator[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    total_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for _, n_turns, plain_text, trained_text, n_chars in parts:
        turns_hash.update(plain_text.encode())
        loss_hash.update(trained_text.encode())
        total_turns += n_turns
        loss_chars += len(trained_text)
        formatted_chars += n_chars
    return (
        conv_id,
        total_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
