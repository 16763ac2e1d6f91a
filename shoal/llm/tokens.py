"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shoal.functions.sql import quote_all
from shoal.llm.batches import (
    encode_binary_column,
    slice_by_weight,
    byte_lengths,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_words,
    split_text_batches,
)
from shoal.llm.expressions import prepare_texts

CACHE_BYTES = 32 << 20
CACHE_PARTS = 256

# Tokenizer output takes on the order of a hundred bytes per token, so limit the input size of each call.
TOKENIZER_CALL_BYTES = 8 << 10


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    *,
    max_tokens: int = 2048,
    end_id: int = 0,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text with a `tokenizers` file, append `end_id`, and split into chunks of up to `max_tokens`.

    Returns one row per chunk: the `keep` columns, `piece` (zero-based chunk index), `start` (token offset in the
    document), `length`, and `ids` as little-endian uint32 values. Only a document's last chunk can be partial.
    A null or empty text yields just the end token. Every row is treated as a document, including duplicates and
    rows with a null id. Other columns are ignored, and empty input gives an empty result. The tokenizer file
    only needs to exist on the driver.
    """
    # Workers reuse broadcast values across tasks, so the encoder stored here and its word cache are reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        for batch in split_text_batches(batches):
            ids, offsets = broadcast_state.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // max_tokens)
            doc_idx = offsets_to_parent_indices(lengths_to_offsets(chunk_counts))
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_lengths = np.minimum(
                doc_lengths[doc_idx] - chunk_idx * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "kept": batch["kept"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_tokens,
                    "length": chunk_lengths,
                    "ids": encode_binary_column(
                        ids.astype("<u4", copy=False), lengths_to_offsets(chunk_lengths)
                    ),
                }
            )

    texts = prepare_texts(docs, text_column, kept=f"struct({quote_all(keep)})")
    schema = f"{texts.select('kept').schema.toDDL()}, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize_partition, schema).select(
        "kept.*", "piece", "start", "length", "ids"
    )


class Encoder:
    """Tokenizer wrapper for Arrow columns that caches ids per distinct word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _encodes_words_independently(self._tokenizer)
        self._cache = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset into them. No special tokens are added."""
        if not self.by_word:
            ids = self._tokenize(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = split_words(texts)
        ids = self._cached_ids(words.dictionary).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets].astype(
            np.int64
        )

    def _cached_ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the distinct `words`, tokenizing only cache misses.

        The lookup builds its hash table on `words`, since a hash table of the cache would be large.
        """
        word_indices = pc.index_in(self._cache["word"], words)
        is_new = np.ones(len(words), bool)
        is_new[hit_indices := word_indices.drop_null().to_numpy()] = False
        new_words = words.filter(is_new)
        new_ids = self._tokenize(new_words)
        ids = pa.concat_arrays(
            [*self._cache["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )

        batches = [
            *self._cache.to_batches(),
            pa.record_batch([new_words, new_ids], self._cache.schema),
        ]
        # Common words tend to appear early, so evict the newest entries when the cache is full.
        is_full = (
            sum(batch.nbytes for batch in batches) > CACHE_BYTES
            or len(batches) > CACHE_PARTS
        )
        self._cache = pa.Table.from_batches(
            batches[: len(batches) * 7 // 8] if is_full else batches, self._cache.schema
        )
        return ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_new)]))
        )

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = [np.empty(0, np.uint32)], []
        for row_slice in slice_by_weight(byte_lengths(texts), TOKENIZER_CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            lengths.extend(map(len, batch_ids))
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(lengths), pa.int32()), np.concatenate(ids)
        )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check whether tokenizing word by word gives the same ids as tokenizing the full text.

    Requires a pre-tokenizer, no dropout, no added tokens that span whitespace, and matching ids on sample texts.
    """
    spans_whitespace = any(
        len(token.content.split()) != 1
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        spans_whitespace
        or getattr(tokenizer.model, "dropout", None)
        or tokenizer.pre_tokenizer is None
    ):
        return False

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    words = [
        "Of",
        "the",
        "it",
        "'s",
        "12",
        "34",
        ".",
        "?!",
        "e",
        "\u0301e",
        "中",
        "文",
        "end.",
    ]
    per_word_ids = [token_id for word in words for token_id in encode(word)]
    return all(
        encode(sep + sep.join(words) + sep) == per_word_ids
        for sep in [*" \t\n\v\f\r", "  ", "\n\n"]
    )
