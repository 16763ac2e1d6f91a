"""Score texts with a hidden Markov language model trained on the whole corpus.

A text is tokenized into its words, with A-Z lowercased, plus an end token. The most frequent words are symbols
of the model. Any other word is emitted in two steps: the state emits a suffix class, and the class emits the
word based on its count. The model's matrices therefore have a fixed size, while its vocabulary is a table
that grows with the corpus. Only the head of that table is sent to the tasks; rarer words are looked up with a join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, log2, monotonically_increasing_id

from shoal.functions.arrow import to_list_array
from shoal.functions.sql import aliased_columns, quote_all
from shoal.llm.batches import (
    encode_binary_column,
    slice_by_weight,
    decode_binary_column,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    get_bytes_and_offsets,
    split_words,
    split_text_batches,
)
from shoal.llm.expressions import ARROW_BATCH_BYTES, prepare_texts
from shoal.llm.markov import HiddenMarkovModel
from shoal.operators.joins import lookup_join
from shoal.operators.staging import Sized, scratch_tables, materialize

# Symbol ids are assigned in order: the suffix classes, the end token, then the most frequent words.
WORD_CLASSES = 1021
END_SYMBOL = WORD_CLASSES

MAX_HEAD_WORD_BYTES = 64
WORD_COUNT_BUFFER_BYTES = 8 << 20
TOKENS_PER_STEP = 1 << 18
TOKENS_PER_TASK = 1 << 25


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary head: `words` sorted by descending `counts`, of which the first `own_symbols` are model symbols.

    `class_sizes` holds, per class, the sum of count + 1 over its words, plus 1 for out-of-vocabulary words.
    """

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    class_sizes: np.ndarray
    texts: int

    @property
    def symbol_counts(self) -> np.ndarray:
        """The approximate frequency of each symbol in the training data."""
        return np.concatenate(
            [self.class_sizes, [self.texts], self.counts[: self.own_symbols]]
        )

    def encode(self, texts: pa.Array) -> pa.RecordBatch:
        """Encode each text as `symbols`, with partial metrics from the vocabulary head and `rare_words` to look up later.

        `log_counts` sums log10(count + 1) over the tokens, and `log_choices` sums log10 P(word | class).
        """
        words = split_words(pc.ascii_lower(texts))
        rank = (
            pc.index_in(words.dictionary, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        count = np.append(self.counts, 0)[rank]
        word_class = _word_classes(words.dictionary)
        symbol = np.where(
            rank < self.own_symbols, END_SYMBOL + 1 + rank, word_class
        ).astype(np.uint16)
        log_prob_in_class = np.where(
            rank < self.own_symbols,
            0,
            np.log10((count + 1) / self.class_sizes[word_class]),
        )

        text_indices = offsets_to_parent_indices(words.offsets)
        is_rare = (count == 0)[words.codes]
        token_counts = np.diff(words.offsets) + 1
        rare_counts = np.bincount(text_indices[is_rare], minlength=len(texts))
        log_counts = np.bincount(
            text_indices, np.log10(count + 1)[words.codes], len(texts)
        )
        symbols = np.insert(symbol[words.codes], words.offsets[1:], END_SYMBOL)
        return pa.record_batch(
            {
                "symbols": encode_binary_column(
                    symbols, lengths_to_offsets(token_counts)
                ),
                "n_tokens": token_counts,
                "n_known": token_counts - rare_counts - (self.texts == 0),
                "log_counts": log_counts + np.log10(self.texts + 1),
                "log_choices": np.bincount(
                    text_indices, log_prob_in_class[words.codes], len(texts)
                ).astype(float),
                "rare_words": to_list_array(
                    text_indices[is_rare],
                    words.dictionary.take(words.codes[is_rare]),
                    len(texts),
                ),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the vocabulary table (`word`, `count`), its in-memory head, and the hidden Markov model."""

    vocabulary: Sized
    lexicon: Lexicon
    markov: HiddenMarkovModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        states: int = 16,
        iterations: int = 6,
        word_symbols: int = 16_384,
        head_words: int = 262_144,
        run_tokens: int = 256,
        text_column: str = "text",
    ) -> "LanguageModel":
        """Train with `iterations` passes of Baum-Welch, each over every token of every row.

        Up to `word_symbols` words get their own symbol, and up to `head_words` are sent to every task. Training
        splits texts into chunks of `run_tokens` to bound the memory of the backward pass. Null texts are treated
        as empty, duplicate rows each count, and empty input produces a model with an empty vocabulary.
        """
        if END_SYMBOL + word_symbols >= 1 << 16:
            raise ValueError(f"word_symbols must be below {(1 << 16) - END_SYMBOL}")
        texts = prepare_texts(docs, text_column)
        vocabulary = texts.mapInArrow(
            _count_words, "word string, word_class int, count bigint"
        )
        vocabulary = vocabulary.groupBy("word").agg(
            *aliased_columns(word_class="min(word_class)", count="sum(count)")
        )
        vocabulary = materialize(vocabulary, words="coalesce(sum(count), 0)")
        lexicon = _build_lexicon(
            vocabulary.frame, texts.count(), word_symbols, max(head_words, word_symbols)
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                lexicon.encode(batch["text"]).select(["symbols"])
                for batch in split_text_batches(batches)
            )

        hmm = HiddenMarkovModel.initial(lexicon.symbol_counts, states)
        spark = docs.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            vocabulary.totals["words"] // TOKENS_PER_TASK,
        )
        with scratch_tables(spark) as stage:
            encoded = stage(
                texts.mapInArrow(encode_batches, "symbols binary")
            ).frame.coalesce(num_partitions)
            for _ in range(iterations):
                hmm = HiddenMarkovModel.from_counts(
                    _expected_counts(encoded, hmm, run_tokens)
                )
        return cls(vocabulary, lexicon, hmm)

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Return one row per row of `docs`, with the `keep` columns and metrics for its full text.

        `score` is the model's log10 probability of the text. `n_known` counts how many of its `n_tokens` occur among the
        `train_tokens` training tokens. `base_score` is the baseline log10 probability under an add-one unigram model.
        A null or empty text consists of only the end token. Duplicate rows and rows with null ids are retained,
        other columns are ignored, and empty input returns an empty result.
        """
        lexicon, hmm = self.lexicon, self.markov

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The forward algorithm takes one step per token of the longest text, so run it on whole batches.
            for batch in split_text_batches(batches, 2 * ARROW_BATCH_BYTES):
                encoded = pa.concat_batches(
                    [
                        lexicon.encode(sub_batch["text"])
                        for sub_batch in split_text_batches([batch])
                    ]
                )
                log_likelihoods = hmm.log10_likelihoods(
                    *decode_binary_column(encoded["symbols"], np.uint16)
                )
                yield encoded.set_column(0, "kept", batch["kept"]).append_column(
                    "log_symbols", pa.array(log_likelihoods)
                )

        texts = prepare_texts(docs, text_column, kept=f"struct({quote_all(keep)})")
        metrics_schema = "n_tokens bigint, n_known bigint, log_counts double, log_choices double, rare_words array<string>"
        scored = texts.mapInArrow(
            score_batches,
            f"{texts.select('kept').schema.toDDL()}, {metrics_schema}, log_symbols double",
        )
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))

        rare_words = scored.frame.selectExpr("row", "explode(rare_words) AS word")
        rare_words = lookup_join(
            rare_words, self.vocabulary.select("word", "count"), ["word"]
        ).groupBy("row")
        rare_words = rare_words.agg(
            *aliased_columns(n_rare="count(*)", log_rare="sum(log10(count + 1))")
        )
        train_tokens = self.vocabulary.totals["words"] + lexicon.texts
        vocabulary_size = self.vocabulary.rows + (lexicon.texts > 0)
        return scored.frame.join(rare_words, "row", "left").selectExpr(
            "kept.*",
            "n_tokens",
            "n_known + nvl(n_rare, 0) AS n_known",
            f"{train_tokens}L AS train_tokens",
            f"log_counts + nvl(log_rare, 0) - n_tokens * log10({train_tokens + vocabulary_size + 1}) AS base_score",
            "log_symbols + log_choices + nvl(log_rare, 0) AS score",
        )


def _word_classes(words: pa.Array) -> np.ndarray:
    """Map each word to a suffix class by its last two bytes, which are good indicators of inflection and punctuation."""
    data, offsets = get_bytes_and_offsets(words)
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (prev_byte.astype(np.int32) * 256 + last_byte) % WORD_CLASSES


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words in a partition, flushing the dictionary whenever it exceeds `WORD_COUNT_BUFFER_BYTES`."""
    dictionary = pa.array([], pa.string())
    counts = np.zeros(0, np.int64)
    for batch in split_text_batches(batches):
        dictionary, codes, _ = split_words(pc.ascii_lower(batch["text"]), dictionary)
        counts = np.bincount(codes, minlength=len(dictionary)) + np.pad(
            counts, (0, len(dictionary) - len(counts))
        )
        if dictionary.nbytes > WORD_COUNT_BUFFER_BYTES:
            yield pa.record_batch(
                {
                    "word": dictionary,
                    "word_class": _word_classes(dictionary),
                    "count": counts,
                }
            )
            dictionary, counts = dictionary[:0], counts[:0]
    if len(dictionary):
        yield pa.record_batch(
            {
                "word": dictionary,
                "word_class": _word_classes(dictionary),
                "count": counts,
            }
        )


def _build_lexicon(
    vocabulary: DataFrame, num_texts: int, word_symbols: int, head_words: int
) -> Lexicon:
    """Collect the vocabulary head. Words seen once stay in their classes to estimate the probability of unseen words."""
    eligible = vocabulary.filter(
        f"count > 1 AND octet_length(word) <= {MAX_HEAD_WORD_BYTES}"
    )
    # Build a log2 histogram of the counts first, so that few words outside the head need to be sorted.
    histogram = sorted(
        eligible.groupBy(floor(log2("count"))).agg(F.count("*")).collect(), reverse=True
    )
    cutoff_bin = np.searchsorted(
        np.cumsum([num_words for _, num_words in histogram]), head_words
    )
    min_count = 2 ** histogram[cutoff_bin][0] if cutoff_bin < len(histogram) else 0
    head = (
        eligible.filter(f"count >= {min_count}")
        .orderBy(desc("count"), "word")
        .limit(head_words)
        .toArrow()
    )
    counts = head["count"].to_numpy()
    num_symbols = min(word_symbols, len(head))

    classes = (
        vocabulary.groupBy("word_class")
        .agg(*aliased_columns(size="sum(count + 1)"))
        .toArrow()
    )
    class_sizes = 1 + np.bincount(
        classes["word_class"].to_numpy(), classes["size"].to_numpy(), WORD_CLASSES
    )
    class_sizes = class_sizes - np.bincount(
        head["word_class"].to_numpy()[:num_symbols],
        counts[:num_symbols] + 1,
        WORD_CLASSES,
    )
    return Lexicon(
        head["word"].cast(pa.string()).combine_chunks(),
        counts,
        num_symbols,
        class_sizes,
        num_texts,
    )


def _expected_counts(
    encoded: DataFrame, hmm: HiddenMarkovModel, run_tokens: int
) -> np.ndarray:
    """Run one E-step: sum the expected counts within each partition, then aggregate the partial sums by matrix row."""
    state_columns = [f"state{state}" for state in range(len(hmm.start))]
    shape = (1 + len(state_columns) + len(hmm.emission), len(state_columns))

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            symbols, offsets = decode_binary_column(batch["symbols"], np.uint16)
            chunk_counts = -(-np.diff(offsets) // run_tokens)
            text_indices = offsets_to_parent_indices(lengths_to_offsets(chunk_counts))
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            starts = offsets[text_indices] + chunk_indices * run_tokens
            lengths = np.minimum(offsets[text_indices + 1] - starts, run_tokens)
            for chunk_slice in slice_by_weight(lengths, TOKENS_PER_STEP):
                totals += hmm.expected_counts(
                    symbols,
                    starts[chunk_slice],
                    lengths[chunk_slice],
                    chunk_indices[chunk_slice] == 0,
                )
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *totals[nonzero_rows].T.copy()], ["row", *state_columns]
        )

    partial_sums = encoded.mapInArrow(
        accumulate_counts,
        ", ".join(["row bigint", *(f"{state} double" for state in state_columns)]),
    )
    summed = partial_sums.groupBy("row").sum(*state_columns).toArrow()
    counts = np.zeros(shape)
    counts[summed["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in summed.columns[1:]]
    )
    return counts
