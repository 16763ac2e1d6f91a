"""Find cliques in large groups of near-duplicate texts without pairwise comparison.

Take any shingle set C as the group's core. Two texts x and y share at least len(x & C) + len(y & C) - len(C)
shingles. If this bound links each of x and y to a text with the same counts as its own, it also links x to y.
The texts that pass this test therefore form a clique, at the cost of one intersection each. The choice of
core affects only how many texts pass; all other pairs are still compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoal.functions.sql import aliased_columns
from shoal.llm.batches import (
    encode_binary_column,
    decode_binary_column,
    split_text_batches,
)
from shoal.llm.minhash import shingle_sets
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import top_rows
from shoal.operators.staging import Sized, Stage

# Number of texts sampled per family. The core is the set of shingles found in a majority of them.
CORE_SAMPLE_SIZE = 15


def find_cliques(
    texts: DataFrame, families: Sized, threshold: float, width: int, stage: Stage
) -> Sized:
    """Return each member's `id`, `clique` (the smallest member id) and `links` within it, counting duplicates.

    `texts` has `id`, `content` and `text`. `families` has one row per text to test, with `id`, `content`,
    `copies` and its candidate `family`. Families with identical cores are merged into one clique.
    """
    if not families.rows:
        return families.select("id", "id AS clique", "0L AS links")

    sample = stage(
        top_rows(
            families.frame, ["family"], "xxhash64(id), id", CORE_SAMPLE_SIZE
        ).select("id", "content", "family")
    )
    sample_texts = (
        lookup_join(texts, sample, ["id", "content"])
        .dropDuplicates(["id"])
        .select("family", "text")
    )
    cores = stage(
        sample_texts.groupBy("family").applyInArrow(
            lambda group: _compute_core_shingles(group, width),
            "family bigint, core binary",
        )
    )

    candidates = lookup_join(
        lookup_join(texts, families, ["id", "content"]),
        cores,
        ["family"],
        like=families.frame,
    )
    candidates = candidates.selectExpr(
        "id", "copies", "xxhash64(core) AS core_hash", "core", "text"
    )
    filter_members = partial(_filter_close_to_core, threshold=threshold, width=width)
    members = stage(
        candidates.mapInArrow(
            filter_members, "id bigint, copies bigint, core_hash bigint"
        ).distinct()
    ).frame

    totals = cores.derive(
        members.groupBy("core_hash").agg(
            *aliased_columns(clique="min(id)", all_copies="sum(copies)")
        )
    )
    link_counts = lookup_join(members, totals, ["core_hash"]).selectExpr(
        "id", "clique", "all_copies - copies AS links"
    )
    return stage(link_counts.filter("links > 0"))


def is_close_to_core(shingles: np.ndarray, core: np.ndarray, threshold: float) -> bool:
    """Check whether a set's core overlap guarantees Jaccard similarity >= `threshold` with every set that passes."""
    min_overlap = 2 * len(np.intersect1d(shingles, core, assume_unique=True)) - len(
        core
    )
    return min_overlap / (2 * len(shingles) - min_overlap) >= threshold


def _compute_core_shingles(sample: pa.Table, width: int) -> pa.Table:
    batch_shingles = [
        shingle_sets(batch["text"], width)[0]
        for batch in split_text_batches(sample.to_batches())
    ]
    shingles, doc_counts = np.unique(np.concatenate(batch_shingles), return_counts=True)
    core = shingles[2 * doc_counts > len(sample)]
    return pa.table(
        {
            "family": sample["family"][:1],
            "core": encode_binary_column(core, np.array([0, len(core)])),
        }
    )


def _filter_close_to_core(
    batches: Iterator[pa.RecordBatch], threshold: float, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        sets, cores = _split_at_offsets(
            *shingle_sets(batch["text"], width)
        ), _split_at_offsets(*decode_binary_column(batch["core"], np.uint64))
        is_close = [
            is_close_to_core(shingles, core, threshold)
            for shingles, core in zip(sets, cores, strict=True)
        ]
        yield batch.select(["id", "copies", "core_hash"]).filter(
            pa.array(is_close, pa.bool_())
        )


def _split_at_offsets(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    return (values[start:stop] for start, stop in pairwise(offsets.tolist()))
