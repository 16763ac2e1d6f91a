"""Document quality filtering: two fixed thresholds, plus outlier detection per language and source.

Only built-in SQL functions are used. Statistics are computed within each row, so no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shoal.functions.sql import double, aliased_columns, quote
from shoal.llm.expressions import (
    WORD_PATTERN,
    wrap_rows_in_struct,
    content_hash,
    let_expr,
    window_hashes,
)
from shoal.llm.robust_distance import chi_square_quantile, robust_distances
from shoal.operators.joins import lookup_join
from shoal.operators.staging import materialize

_MAIN_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_EXTRA_STATISTICS = ("n_distinct_words", "n_lines", "n_capitals", "n_non_letters")
STATISTICS = (*_MAIN_STATISTICS, *_EXTRA_STATISTICS)

# Outlier features as (ratio transformed to be roughly normal, smallest meaningful difference).
AXES = {
    "_word_length": ("ln(word_chars / n_words)", 0.1),
    "_variety": ("log1p(n_distinct_words) / log1p(n_words)", 0.03),
    "_symbols": ("sqrt(n_symbols / n_words)", 0.06),
    "_dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "_repeats": ("sqrt(n_repeat_words / n_words)", 0.15),
    "_capitals": ("sqrt(n_capitals / word_chars)", 0.07),
    "_non_letters": ("sqrt(n_non_letters / word_chars)", 0.07),
}

# Exact duplicates share both their min and max word n-gram hash; near-duplicates almost always share at least one.
_FAMILY_KEY_EXPRS = {
    "_lowest_window": "array_min(_hashes)",
    "_highest_window": "array_max(_hashes)",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `assess_quality`.

    A document fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent`
    of its words are in repeated n-grams of length `window`. The rest are compared within peer groups defined
    by the `peers` columns. Groups with fewer than `min_peers` documents are pooled by all but the last of
    these columns; a pool that is still too small gets no estimate and its documents are kept. A document is
    rejected if its distance exceeds the cutoff with upper-tail probability `tail` under a normal distribution.
    The estimate tolerates an outlier fraction of up to 1 - `support` per group, with duplicates counted once.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    window: int = 8
    peers: Sequence[str] = ("lang", "source")
    min_peers: int = 15
    support: float = 0.7
    tail: float = 1e-8


def text_statistics(
    docs: DataFrame, ngram_size: int = 8, text_column: str = "text", **passthrough: str
) -> DataFrame:
    """Return the `passthrough` expressions and full-text `STATISTICS` per document. Null text is treated as empty.

    `word_chars` counts the code points in words and `n_symbols` the characters in `#*$%&|<>`. `n_lines` counts
    non-blank lines, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the
    words covered by a repeated n-gram of `ngram_size` words, including its first occurrence.
    """
    return _compute_text_metrics(docs, ngram_size, text_column, **passthrough).drop(
        *_FAMILY_KEY_EXPRS
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, the `STATISTICS`, `base_failed`, `kept` and its robust `distance`.

    Every document that passes the base rules contributes to its group's minimum covariance determinant estimate.
    Exact and near-duplicates count as one observation, so heavy duplication cannot dominate the estimate.
    Null and empty texts fail the base rules and get a null distance, as do documents without enough peers.
    A null language or source is treated as a regular value. Duplicate rows and null ids are preserved, and identical
    texts in a group get the same verdict. Other columns are ignored, and empty input returns an empty result.
    """
    return _compute_verdicts(docs, rules, id_column, text_column).selectExpr(
        f"_id AS {quote(id_column)}",
        *_MAIN_STATISTICS,
        "base_failed",
        "kept",
        "distance",
        *_EXTRA_STATISTICS,
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, preserving all columns."""
    join_keys = _row_keys(rules, id_column, text_column)
    verdicts = _compute_verdicts(docs, rules, id_column, text_column)
    rejected = materialize(verdicts.filter("NOT kept").select(*join_keys).distinct())
    return lookup_join(
        wrap_rows_in_struct(docs, **join_keys),
        rejected,
        list(join_keys),
        "anti",
        null_safe=True,
        like=verdicts,
    ).select("_row.*")


def _compute_text_metrics(
    docs: DataFrame, ngram_size: int, text_column: str, **passthrough: str
) -> DataFrame:
    """Compute the `text_statistics` columns and near-duplicate keys (`_FAMILY_KEY_EXPRS`) for each document."""
    text_expr = f"coalesce(string({quote(text_column)}), '')"
    tokenized = docs.select(
        *aliased_columns(
            **passthrough,
            _text=text_expr,
            _words=f"regexp_extract_all({text_expr}, {WORD_PATTERN}, 0)",
            _lines=rf"filter(split({text_expr}, '\n'), line -> line RLIKE {WORD_PATTERN})",
        )
    )
    tokenized = tokenized.selectExpr(
        "*", f"{window_hashes('_words', ngram_size)} AS _hashes"
    )
    count_exprs = {
        "n_words": "size(_words)",
        "word_chars": "length(concat_ws('', _words))",
        "n_symbols": "regexp_count(_text, '[#*$%&|<>]')",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": _count_repeated_words("_words", "_hashes", ngram_size),
        "n_distinct_words": "size(array_distinct(_words))",
        "n_lines": "size(_lines)",
        "n_capitals": r"regexp_count(_text, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(_text, r'[^\p{L}\s\p{M}]')",
    }
    return tokenized.select(
        *passthrough,
        *aliased_columns(
            **{name: f"bigint({count_exprs[name]})" for name in STATISTICS},
            **_FAMILY_KEY_EXPRS,
        ),
    )


def _row_keys(rules: QualityRules, id_column: str, text_column: str) -> dict[str, str]:
    return {
        "_id": quote(id_column),
        "_content": content_hash(text_column, *rules.peers),
    }


def _compute_verdicts(
    docs: DataFrame, rules: QualityRules, id_column: str, text_column: str
) -> DataFrame:
    group_keys = {
        "_peers": content_hash(*rules.peers),
        "_pool": content_hash(*rules.peers[:-1]),
    }
    metrics = _compute_text_metrics(
        docs,
        rules.window,
        text_column,
        **_row_keys(rules, id_column, text_column),
        **group_keys,
    )
    base_failed_expr = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    metrics = materialize(
        metrics.select("*", *aliased_columns(base_failed=f"({base_failed_expr})"))
    )

    group_sizes = materialize(
        metrics.frame.filter("NOT base_failed")
        .groupBy(*group_keys)
        .agg(*aliased_columns(_size="count(*)"))
    )
    pool_sizes = (
        group_sizes.frame.filter(f"_size < {rules.min_peers}")
        .groupBy("_pool")
        .agg(*aliased_columns(_pooled="sum(_size)"))
    )
    group_expr = f"CASE WHEN _size >= {rules.min_peers} THEN _peers WHEN _pooled >= {rules.min_peers} THEN _pool END"
    group_lookup = materialize(
        lookup_join(
            group_sizes.frame, group_sizes.derive(pool_sizes), ["_pool"], "left"
        ).select("_peers", *aliased_columns(_group=group_expr))
    )

    feature_exprs = {
        name: f"if(base_failed, null, {expr} / {double(scale)})"
        for name, (expr, scale) in AXES.items()
    }
    features = lookup_join(metrics.frame, group_lookup, ["_peers"], "left")
    features = features.select(
        "*",
        *aliased_columns(
            _fitted_group="if(base_failed, null, _group)", **feature_exprs
        ),
    )
    scored = robust_distances(
        metrics.derive(features),
        "_fitted_group",
        list(AXES),
        families=list(_FAMILY_KEY_EXPRS),
        support=rules.support,
    )
    max_distance = chi_square_quantile(1 - rules.tail, len(AXES)) ** 0.5
    return scored.selectExpr(
        "*",
        f"NOT base_failed AND coalesce(distance <= {double(max_distance)}, true) AS kept",
    )


def _count_repeated_words(words_expr: str, hashes_expr: str, ngram_size: int) -> str:
    """Build a SQL expression that counts the words in repeated n-grams in O(n log n) by sorting the n-grams.

    Most documents skip the sort: if all n-gram hashes are distinct, so are the n-grams.
    """
    starts = f"sequence(1, size(words) - {ngram_size - 1})"
    ngram_slice = f"slice(words, start, {ngram_size})"
    sorted_ngrams = f"sort_array(transform({starts}, start -> struct(concat_ws(' ', {ngram_slice}) AS text, start AS start)))"
    is_duplicate = "(one, i) -> one.text = get(windows, i - 1).text OR one.text = get(windows, i + 1).text"
    duplicate_starts = let_expr(
        "windows", sorted_ngrams, f"sort_array(filter(windows, {is_duplicate}).start)"
    )
    newly_covered = f"transform(repeated, (start, i) -> least({ngram_size}, start - get(repeated, i - 1)))"
    covered_count = let_expr(
        "repeated",
        duplicate_starts,
        f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
    )
    all_distinct = f"size(words) <= {ngram_size} OR size(array_distinct({hashes_expr})) = size(words) - {ngram_size - 1}"
    return let_expr("words", words_expr, f"if({all_distinct}, 0, {covered_count})")
