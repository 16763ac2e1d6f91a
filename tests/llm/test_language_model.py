import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from shoal.llm import plain_sql, queries
from shoal.llm.language_model import LanguageModel
from shoal.llm.markov import HiddenMarkovModel
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_rng,
    random_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_result_equal


def test_forward_backward_matches_sum_over_all_state_paths():
    rng = make_rng()
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 5, 3).T
    )
    sequences = [[2], [0, 1, 3, 3, 0], [3, 1], [1, 1, 2, 0]]
    likelihoods, counts = [], np.zeros((9, 3))
    for sequence in sequences:
        path_probabilities = {
            path: model.start[path[0]]
            * math.prod(model.transition[state_pair] for state_pair in pairwise(path))
            * model.emission[sequence, path].prod()
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(counts, (rows, path * 2), probability / likelihoods[-1])

    symbols = np.concatenate(sequences)
    offsets = np.cumsum([0, *map(len, sequences)])
    np.testing.assert_allclose(
        model.log10_likelihoods(symbols, offsets), np.log10(likelihoods)
    )
    actual = model.expected_counts(
        symbols, offsets[:-1], np.diff(offsets), np.ones(4, bool)
    )
    np.testing.assert_allclose(actual, counts, rtol=1e-4)


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, folder, expected
):
    actual = queries.language_model_scores(spark, folder).toArrow()
    expected_table = expected.sql(plain_sql.UNIGRAM_SCORES_SQL)
    assert_result_equal(actual.select(expected_table.column_names), expected_table)
    held_out = actual.filter(actual["held_out"]).to_pandas()
    assert held_out.base_score.sum() * 0.95 < held_out.score.sum() < 0


def test_hidden_states_learn_word_order(spark):
    rng = make_rng()
    texts = [
        " ".join(f"article{a} noun{b}" for a, b in rng.integers(0, 6, (50, 2)))
        for _ in range(50)
    ]
    model = LanguageModel.fit(
        make_documents(spark, texts[1:]).coalesce(1), states=2, iterations=40
    )
    eval_docs = make_documents(
        spark, [texts[0], " ".join(rng.permutation(texts[0].split()))]
    )
    ordered, shuffled = model.score(eval_docs).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score + 20
        and shuffled.score < shuffled.base_score - 20
    )


def test_edge_case_scores_match_for_broadcast_and_joined_vocabulary(spark, spread_out):
    rng = make_rng()
    train_texts = [
        None,
        "",
        "É é A a\xa0a",
        "x" * 5000,
        "x" * 5000,
        random_text(rng, 20_000),
    ]
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in enumerate([*train_texts, random_text(rng, 300, 10**6)])
    ]
    rows += [rows[-1], (None, "never seen", "", "")]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    broadcast_scores, join_scores = (
        LanguageModel.fit(
            make_documents(spark, train_texts),
            iterations=1,
            word_symbols=10,
            head_words=head_words,
        ).score(docs)
        for head_words in (10**4, 10)
    )
    assert_result_equal(
        broadcast_scores.selectExpr("doc_id", "round(score, 2)"),
        join_scores.selectExpr("doc_id", "round(score, 2)"),
    )

    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    expected_rows = []
    for doc_id, text, *_ in rows:
        frequencies = np.array([counts[token] for token in tokenize(text)])
        base_score = np.log10(
            (frequencies + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        expected_rows.append(
            (
                doc_id,
                len(frequencies),
                int((frequencies > 0).sum()),
                counts.total(),
                float(base_score),
            )
        )
    assert_result_equal(join_scores.drop("score"), expected_rows)


def test_empty_training_set_and_empty_input(spark):
    docs = make_documents(spark, ["a b", None])
    model = LanguageModel.fit(docs.limit(0), iterations=1)
    actual = model.score(docs).selectExpr(
        "* EXCEPT (score)", "score BETWEEN -20 AND -1"
    )
    assert_result_equal(actual, [(0, 3, 0, 0, 0, True), (1, 1, 0, 0, 0, True)])
    assert_result_equal(model.score(docs.limit(0)), [])
