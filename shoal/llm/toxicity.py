"""Score toxicity severity with ordinal regression on words and word stems.

Spark counts terms in the labelled texts and selects marker terms that indicate toxicity. A cumulative-link
model over these markers then scores every text in one pass without a shuffle. Weights are non-negative and
counts are not normalized by length, so padding a toxic text with harmless content cannot lower its score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, expr, lit, tanh

from shoal.functions.arrow import to_list_array
from shoal.functions.sql import double, in_sample, aliased_columns, quote
from shoal.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    split_words,
    split_text_batches,
)
from shoal.llm.expressions import (
    WORD_PATTERN,
    limit_arrow_batch_bytes,
    let_expr,
    sanitize_text,
    prepare_texts,
    window_hashes,
)
from shoal.llm.ordinal import OrdinalModel, SparseMatrix
from shoal.operators.joins import lookup_join
from shoal.operators.staging import Sized, Stage, collect_stats, scratch_tables

STEM_LETTERS = 4
MAX_TERM_LETTERS = 64

# Minimum ratio of a marker's frequency in toxic texts to its frequency in harmless texts.
MIN_LIFT = 4

# Shingle size in words. Examples that share their minimum or maximum shingle hash are treated as duplicates.
COPY_WINDOW = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Marker terms (stems end in `*`) and an ordinal regression on log(1 + count) of each term."""

    markers: pa.Array
    regression: OrdinalModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        grade_column: str = "grade",
        escalate_at: Sequence[int] = (),
        max_examples: int = 40_000,
        max_markers: int = 4096,
        min_evidence: float = 20.0,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "ToxicityModel":
        """Fit the model on `labels`, which assign documents an integer grade: 0 is harmless, higher is more severe.

        At most `max_examples` labels are sampled by hash, balanced between toxic and harmless where possible.
        At most `max_markers` terms are selected, each with a likelihood-ratio statistic of at least `min_evidence`.
        Binary labels can be refined with `escalate_at`: a toxic text's grade increases by one for each
        threshold that its marker count reaches.

        Labels with a null id, a null or negative grade, or no matching document are ignored. If an id has several
        labels, the highest grade is used. Exact and near duplicates with the same grade count as one example.
        Unless there are both harmless and toxic examples, the model rates every text 0.
        """
        with scratch_tables(docs.sparkSession) as stage:
            sampled_labels = _sample_labels(
                labels, id_column, grade_column, max_examples, stage
            )
            texts = prepare_texts(docs, text_column, id=quote(id_column))
            examples = (
                lookup_join(texts, sampled_labels, ["id"])
                .groupBy("id", "grade")
                .agg(*aliased_columns(text="max(text)"))
            )
            examples = collect_stats(
                _deduplicate_examples(stage(examples).frame, stage),
                toxic="count_if(grade > 0)",
            )
            if not 0 < examples.totals["toxic"] < examples.rows:
                return cls(
                    pa.array([], pa.string()),
                    OrdinalModel(np.zeros(1, int), np.empty(0), np.empty(0)),
                )
            markers = _select_marker_terms(examples, max_markers, min_evidence)
            counts, grades = _marker_counts(examples.frame, markers)

        marker_totals = counts.times(np.ones(len(markers)))
        grades = grades + (grades > 0) * np.searchsorted(
            sorted(escalate_at), marker_totals, "right"
        )
        return cls(
            markers, OrdinalModel.fit(_log_scale_counts(counts), len(markers), grades)
        )

    def rate(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Append `expected_severity`, the median `grade`, `toxic_probability` and `is_toxic` (grade above 0).

        Texts are not truncated; null and empty texts are rated like any text without markers. All rows are
        preserved, including duplicates, and input columns with these four names are overwritten.
        """
        score = self._score(docs, text_column)
        grades = self.regression.grades
        thresholds = self.regression.thresholds.tolist()
        grade_deltas = np.diff(grades).tolist()
        tail_probs = [
            0.5 + 0.5 * tanh((score - threshold) / 2) for threshold in thresholds
        ]
        threshold_flags = [(score > threshold).cast("int") for threshold in thresholds]
        grade = sum(
            (
                delta * flag
                for delta, flag in zip(grade_deltas, threshold_flags, strict=True)
            ),
            lit(0),
        )
        return docs.withColumns(
            {
                "expected_severity": sum(
                    (
                        delta * prob
                        for delta, prob in zip(grade_deltas, tail_probs, strict=True)
                    ),
                    lit(0.0),
                ),
                "grade": grade,
                "toxic_probability": tail_probs[0] if tail_probs else lit(0.0),
                "is_toxic": grade > 0,
            }
        )

    def keep_harmless(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Filter out the rows that `rate` classifies as toxic, leaving the columns unchanged."""
        thresholds = self.regression.thresholds
        return (
            docs.filter(self._score(docs, text_column) <= float(thresholds[0]))
            if len(thresholds)
            else docs
        )

    def _score(self, docs: DataFrame, text_column: str) -> Column:
        limit_arrow_batch_bytes(docs.sparkSession)

        @arrow_udf("double")
        def severity_score(texts: pa.Array) -> pa.Array:
            batches = split_text_batches([pa.record_batch({"text": texts})])
            features = (
                _log_scale_counts(count_terms(batch["text"], self.markers)[1])
                for batch in batches
            )
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(matrix.times(self.regression.weights) for matrix in features),
                    ]
                )
            )

        return severity_score(expr(sanitize_text(text_column)))


def count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, SparseMatrix]:
    """Return the vocabulary (`terms`, or all terms found if omitted) and the document-term count matrix.

    A term is a lowercased alphanumeric token or its stem: the first `STEM_LETTERS` characters followed by `*`.
    Terms are extracted once per distinct word rather than once per occurrence.
    """
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.dictionary), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
    tokens = pc.utf8_slice_codeunits(token_lists.flatten(), 0, MAX_TERM_LETTERS)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(tokens, 0, STEM_LETTERS), "*", ""
    )
    token_lengths = pc.utf8_length(tokens).to_numpy()
    is_valid = np.concatenate([token_lengths > 0, token_lengths >= STEM_LETTERS])
    extracted_terms = pa.concat_arrays([tokens, stems]).filter(is_valid)
    terms = extracted_terms.unique() if terms is None else terms

    term_idx = pc.index_in(extracted_terms, terms).fill_null(-1).to_numpy()
    word_idx = np.tile(pc.list_parent_indices(token_lists).to_numpy(), 2)[is_valid][
        term_idx >= 0
    ]
    terms_by_word = term_idx[term_idx >= 0][np.argsort(word_idx, kind="stable")]
    word_term_counts = np.bincount(word_idx, minlength=len(words.dictionary))

    positions = np.flatnonzero(word_term_counts[words.codes])
    codes = words.codes[positions]
    doc_idx = np.searchsorted(words.offsets, positions, "right") - 1
    occurrences = terms_by_word[
        concat_ranges(
            lengths_to_offsets(word_term_counts)[codes], word_term_counts[codes]
        )
    ]
    doc_term_keys, counts = np.unique(
        np.repeat(doc_idx, word_term_counts[codes]) << 32 | occurrences,
        return_counts=True,
    )
    return terms, SparseMatrix(
        len(texts), doc_term_keys >> 32, doc_term_keys & 0xFFFFFFFF, counts
    )


def _log_scale_counts(counts: SparseMatrix) -> SparseMatrix:
    return counts._replace(values=np.log1p(counts.values))


def _sample_labels(
    labels: DataFrame,
    id_column: str,
    grade_column: str,
    max_examples: int,
    stage: Stage,
) -> Sized:
    grades = labels.select(
        *aliased_columns(id=quote(id_column), grade=f"int({quote(grade_column)})")
    )
    grades = (
        grades.filter("id IS NOT NULL AND grade >= 0")
        .groupBy("id")
        .agg(*aliased_columns(grade="max(grade)"))
    )
    grades = stage(grades, toxic="count_if(grade > 0)")
    num_toxic = grades.totals["toxic"]
    num_harmless = grades.rows - grades.totals["toxic"]
    toxic_sample_size = min(
        num_toxic, max(max_examples // 2, max_examples - num_harmless)
    )
    toxic_filter = in_sample("id", toxic_sample_size / max(num_toxic, 1))
    harmless_filter = in_sample(
        "id", (max_examples - toxic_sample_size) / max(num_harmless, 1)
    )
    sampled = grades.frame.filter(f"if(grade > 0, {toxic_filter}, {harmless_filter})")
    return stage(sampled.orderBy(F.hash("id"), "id").limit(max_examples))


def _deduplicate_examples(examples: DataFrame, stage: Stage) -> DataFrame:
    """Keep the example with the smallest id in each group of near duplicates.

    Otherwise every word of a heavily duplicated toxic text would become a marker.
    """
    hashes = let_expr(
        "words",
        f"regexp_extract_all(text, {WORD_PATTERN}, 0)",
        window_hashes("words", COPY_WINDOW),
    )
    signatures = examples.select("id", "grade", *aliased_columns(hashes=hashes))
    signatures = signatures.select(
        "id",
        "grade",
        *aliased_columns(lowest="array_min(hashes)", highest="array_max(hashes)"),
    )
    canonical = signatures.groupBy("grade", "lowest").agg(
        *aliased_columns(id="min(id)", highest="min(highest)")
    )
    canonical = canonical.groupBy("grade", "highest").agg(
        *aliased_columns(id="min(id)")
    )
    return lookup_join(examples, stage(canonical.select("id")), ["id"], "semi")


def _select_marker_terms(
    examples: Sized, max_markers: int, min_evidence: float
) -> pa.Array:
    """Select the terms most significantly overrepresented in toxic texts, using a G-test on document frequencies."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            terms, counts = count_terms(batch["text"])
            is_toxic = batch["grade"].to_numpy()[counts.rows] > 0
            toxic_counts = np.bincount(counts.columns[is_toxic], minlength=len(terms))
            harmless_counts = np.bincount(
                counts.columns[~is_toxic], minlength=len(terms)
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "harmless": harmless_counts}
            )

    toxic_fraction = examples.totals["toxic"] / examples.rows
    priors = {"toxic": double(toxic_fraction), "harmless": double(1 - toxic_fraction)}
    doc_freqs = examples.frame.mapInArrow(
        count_doc_frequencies, "term string, toxic bigint, harmless bigint"
    )
    doc_freqs = doc_freqs.groupBy("term").agg(
        *aliased_columns(toxic="sum(toxic)", harmless="sum(harmless)")
    )
    g_statistic = " + ".join(
        f"2 * coalesce({n} * ln({n} / (toxic + harmless) / {p}), 0)"
        for n, p in priors.items()
    )
    markers = doc_freqs.filter(
        f"toxic / {priors['toxic']} >= {MIN_LIFT} * harmless / {priors['harmless']}"
    )
    markers = markers.select("term", *aliased_columns(evidence=g_statistic)).filter(
        f"evidence >= {double(min_evidence)}"
    )
    markers = markers.orderBy(desc("evidence"), "term").limit(max_markers).toArrow()
    return markers["term"].cast(pa.string()).combine_chunks()


def _marker_counts(
    examples: DataFrame, markers: pa.Array
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the sparse example-by-marker count matrix and the grades. Both matrix dimensions are bounded."""

    def count_markers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            _, matrix = count_terms(batch["text"], markers)
            list_arrays = [
                to_list_array(matrix.rows, pa.array(field, pa.int32()), len(batch))
                for field in matrix[2:]
            ]
            yield pa.record_batch(
                [batch["place"], batch["grade"], *list_arrays],
                ["place", "grade", "markers", "counts"],
            )

    # Sort the examples deterministically so that the fit is exactly reproducible.
    keyed_examples = examples.selectExpr("xxhash64(id) AS place", "grade", "text")
    table = keyed_examples.mapInArrow(
        count_markers, "place bigint, grade int, markers array<int>, counts array<int>"
    )
    table = table.toArrow().sort_by("place")
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["markers"]).to_numpy()
    )
    columns, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("markers", "counts")
    )
    return SparseMatrix(len(table), rows, columns, counts), table["grade"].to_numpy()
