"""Self-join of documents by the Jaccard similarity of their word n-grams, with Bayesian candidate pruning.

1. Compute a MinHash signature per text. Texts with identical shingles are deduplicated to one representative.
2. Texts whose signatures match in a band share an LSH bucket. Buckets are split into blocks of bounded
   size, and a task compares one pair of blocks (a tile) at a time, pruning pairs as soon as a match is unlikely.
3. Pairs are never stored or shuffled, since a large group of near-duplicates has too many. Instead, each text
   has one home block and records only the home blocks of its remaining candidates.
4. The shingles of these texts are co-located once per pair of home blocks. Candidates are verified exactly and
   reduced to a link count per text and a spanning forest, whose connected components are the duplicate classes.

Hot buckets are first searched for `cliques`, whose links are proven without pairwise comparison. A bucket's
largest clique gets dedicated blocks, which are compared with the other blocks but not with each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shoal.functions.arrow import to_list_array
from shoal.functions.sql import aliased_columns, quote
from shoal.llm.batches import (
    encode_binary_column,
    slice_by_weight,
    group_offsets,
    decode_binary_column,
    offsets_to_parent_indices,
    concat_ranges,
    get_bytes_and_offsets,
    split_text_batches,
    rebatch_by_group,
)
from shoal.llm.cliques import find_cliques
from shoal.llm.expressions import wrap_rows_in_struct, content_hash, prepare_texts
from shoal.llm.minhash import (
    NUM_HASHES,
    BayesianPruner,
    band_width,
    intersection_sizes,
    shingle_sets,
    compute_signatures,
)
from shoal.operators.components import connected_components, merge_labels
from shoal.operators.joins import lookup_join
from shoal.operators.staging import Sized, Stage, scratch_tables, materialize

# A text counts as one extra block row per this many shingles, so that blocks of long texts also fit in memory.
SHINGLES_PER_ROW = 1000
PAIRS_PER_STEP = 1 << 17

# Up to this many blocks, pairwise comparison within a bucket is cheaper than searching it for cliques.
HOT_BUCKET_BLOCKS = 2

# Small batches keep the shingles in the CPU cache while they are hashed repeatedly.
SKETCH_BYTES = 1 << 20

_TILE_KEYS = ["bucket", "low", "high"]
_BUCKET_LOAD_AGGREGATES = {
    "members": "count(*)",
    "weight": f"sum(1 + size div {SHINGLES_PER_ROW})",
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose `width`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace and lowercased. There are no false positives. The false negative rate is
    on the order of `tolerance` at the threshold, and falls steeply above it. `block_rows` sets the size of each
    unit of work and does not limit the results.
    """

    threshold: float = 0.8
    width: int = 5
    tolerance: float = 3e-6
    block_rows: int = 512

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.width >= 1
            and self.block_rows >= 1
        ):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, width and block_rows be positive"
            )


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its integer id, `class_id`, and `n_links`, the number of linked documents.

    A class is a connected component of linked documents, identified by its smallest id. Exact duplicates are linked.
    A text shorter than the shingle width is one shingle. Null texts and texts without words have no shingles or links.
    Rows with the same id are one document; if their texts differ, one is chosen by hash. Rows with a null id
    are excluded. Other columns are ignored, and empty input returns an empty result.
    """
    classes = _find_duplicate_classes(docs, config, id_column, text_column)
    return classes.frame.selectExpr(f"id AS {quote(id_column)}", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each `jaccard_join` class, unchanged. Rows with a null id are retained."""
    classes = _find_duplicate_classes(docs, config, id_column, text_column)
    rows = wrap_rows_in_struct(
        docs, id=f"bigint({quote(id_column)})", content=content_hash(text_column)
    )
    duplicate_ids = Sized(
        classes.frame.filter("id != class_id OR n_rows > 1").select("id"),
        classes.totals["removed"],
    )
    deduplicated = lookup_join(rows, duplicate_ids, ["id"], "anti")
    if classes.totals["repeated"]:
        repeated_keys = classes.frame.filter("id = class_id AND n_rows > 1").select(
            "id", "content"
        )
        representatives = lookup_join(
            rows,
            Sized(repeated_keys, classes.totals["repeated"]),
            ["id", "content"],
            "semi",
        )
        deduplicated = deduplicated.unionByName(representatives.dropDuplicates(["id"]))
    return deduplicated.select("_row.*")


def _find_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> Sized:
    row_keys = {
        "id": f"bigint({quote(id_column)})",
        "content": content_hash(text_column),
    }
    texts = prepare_texts(docs, text_column, **row_keys).filter("id IS NOT NULL")
    pruner = BayesianPruner.of(config.threshold, config.tolerance)

    with scratch_tables(docs.sparkSession) as stage:
        sketches = texts.mapInArrow(
            partial(_sketch_batches, width=config.width),
            "id bigint, content bigint, size bigint, fingerprint binary, signature binary",
        )
        sketches = sketches.groupBy("id").agg(
            *aliased_columns(
                n_rows="count(*)",
                sketch="max(struct(content, size, fingerprint, signature))",
            )
        )
        sketches = stage(sketches.select("id", "n_rows", "sketch.*")).frame
        unique_sketches = sketches.filter("size > 0").groupBy("fingerprint")
        unique_sketches = unique_sketches.agg(
            *aliased_columns(
                copies="count(*)", first="min(struct(id, content, size, signature))"
            )
        )
        unique_sketches = stage(
            unique_sketches.select("fingerprint", "copies", "first.*")
        )

        buckets, hot_buckets = _find_shared_buckets(
            unique_sketches.frame, config, stage
        )
        families = _assign_families(unique_sketches.frame, hot_buckets, config, stage)
        cliques = find_cliques(texts, families, config.threshold, config.width, stage)
        candidates = stage(
            _find_candidates(unique_sketches.frame, buckets, cliques, config, pruner)
        )
        verified = stage(_verify_candidates(texts, candidates, config, pruner)).frame
        linked = stage(
            _build_classes_from_links(
                verified.unionByName(cliques.frame.withColumnRenamed("clique", "root")),
                stage,
            )
        )

        fingerprint_classes = lookup_join(
            unique_sketches.frame.select("fingerprint", "id", "copies"),
            linked,
            ["id"],
            "left",
        ).selectExpr(
            "fingerprint",
            "coalesce(class_id, id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        members = sketches.select("id", "content", "n_rows", "fingerprint")
        members = lookup_join(
            members,
            unique_sketches.derive(fingerprint_classes.filter("n_links > 0")),
            ["fingerprint"],
            "left",
        )
        return materialize(
            members.select(
                "id",
                "content",
                "n_rows",
                *aliased_columns(
                    class_id="nvl(class_id, id)", n_links="nvl(n_links, 0)"
                ),
            ),
            removed="count_if(id != class_id OR n_rows > 1)",
            repeated="count_if(id = class_id AND n_rows > 1)",
        )


def _explode_bands(
    sketches: DataFrame, config: SimilarityConfig, *columns: str
) -> DataFrame:
    """Return one row per text and LSH band, with the given `columns` and the `bucket` hash."""
    width = band_width(config.threshold, config.tolerance)
    bands = sketches.selectExpr(
        "*", f"explode(sequence(0, {NUM_HASHES // width - 1})) AS band"
    )
    return bands.selectExpr(
        *columns,
        f"xxhash64(band, substring(signature, band * {width} + 1, {width})) AS bucket",
    )


def _find_shared_buckets(
    sketches: DataFrame, config: SimilarityConfig, stage: Stage
) -> tuple[Sized, Sized]:
    """Return the `_BUCKET_LOAD_AGGREGATES` for buckets with multiple texts, and for the hot buckets among them."""
    is_hot = f"weight > {HOT_BUCKET_BLOCKS * config.block_rows}"
    buckets = (
        _explode_bands(sketches, config, "size")
        .groupBy("bucket")
        .agg(*aliased_columns(**_BUCKET_LOAD_AGGREGATES))
        .filter("members > 1")
    )
    buckets = stage(buckets, crowded=f"count_if({is_hot})")
    return buckets, Sized(buckets.frame.filter(is_hot), buckets.totals["crowded"])


def _assign_families(
    sketches: DataFrame, crowded: Sized, config: SimilarityConfig, stage: Stage
) -> Sized:
    """Assign a `family` to each text in the hot (`crowded`) buckets.

    Each text votes for its largest bucket, then adopts the most common vote in that bucket. A near-duplicate
    that hashes outside its group's largest bucket is therefore still assigned to the group.
    """
    doc_columns = ["id", "content", "copies"]
    if not crowded.rows:
        return Sized(sketches.selectExpr(*doc_columns, "0L AS family").limit(0), 0)
    memberships = lookup_join(
        _explode_bands(sketches, config, *doc_columns), crowded, ["bucket"]
    ).groupBy(*doc_columns)
    choices = memberships.agg(
        *aliased_columns(
            buckets="collect_list(bucket)", choice="max(struct(members, bucket)).bucket"
        )
    )
    choices = stage(choices).frame
    votes = choices.selectExpr(
        "choice AS family", "explode(buckets) AS choice"
    ).groupBy("choice", "family")
    bucket_families = (
        votes.count()
        .groupBy("choice")
        .agg(*aliased_columns(family="max(struct(count, family)).family"))
    )
    return stage(
        lookup_join(choices, crowded.derive(bucket_families), ["choice"]).select(
            *doc_columns, "family"
        )
    )


def _block_counts(
    buckets: Sized, clique_members: DataFrame, config: SimilarityConfig
) -> Sized:
    """Count blocks per bucket with pairs to compare: `closed_blocks` for its `largest_clique`, `open_blocks` for the rest."""
    clique_loads = (
        _explode_bands(clique_members, config, "clique", "size")
        .groupBy("bucket", "clique")
        .agg(*aliased_columns(**_BUCKET_LOAD_AGGREGATES))
    )
    largest_cliques = clique_loads.groupBy("bucket").agg(
        *aliased_columns(closed="max(struct(weight, members, clique))")
    )

    def block_count_expr(weight: str, members: str) -> str:
        return f"least(ceil(({weight}) / {config.block_rows}), {members})"

    count_columns = aliased_columns(
        largest_clique="closed.clique",
        closed_blocks=f"nvl({block_count_expr('closed.weight', 'closed.members')}, 0)",
        open_blocks=block_count_expr(
            "weight - nvl(closed.weight, 0)", "members - nvl(closed.members, 0)"
        ),
    )
    block_counts = buckets.frame.join(largest_cliques, "bucket", "left").select(
        "bucket", "members", *count_columns
    )
    return buckets.derive(block_counts.filter("open_blocks > 0"))


def _find_candidates(
    sketches: DataFrame,
    buckets: Sized,
    cliques: Sized,
    config: SimilarityConfig,
    pruner: BayesianPruner,
) -> DataFrame:
    """Return texts that have a candidate outside their `clique` after pruning, with their `home` and `partner_homes`."""
    block_counts = _block_counts(
        buckets, lookup_join(sketches, cliques, ["id"]), config
    )
    sketches = lookup_join(sketches, cliques, ["id"], "left").selectExpr(
        "* EXCEPT (clique)", "nvl(clique, id) AS clique"
    )

    # A text gets at most one block per band. Its home is its block in its largest bucket, where its candidates also are.
    in_largest_clique = "clique <=> largest_clique"
    block = f"if({in_largest_clique}, open_blocks + pmod(xxhash64(id), closed_blocks), pmod(xxhash64(id), open_blocks))"
    assignment = f"struct(members, bucket, open_blocks + if({in_largest_clique}, 0, closed_blocks) AS blocks_met, {block} AS block)"
    assignments = lookup_join(
        _explode_bands(sketches, config, "id", "clique"), block_counts, ["bucket"]
    )
    assignments = assignments.groupBy("id").agg(
        *aliased_columns(seats=f"collect_list({assignment})")
    )
    assignments = assignments.join(
        sketches.select("id", "clique", "signature"), "id"
    ).selectExpr(
        "id",
        "clique",
        "signature",
        "xxhash64(array_max(seats)) AS home",
        "inline(seats)",
    )
    tiles = _tiles(
        assignments,
        "sequence(0, blocks_met - 1)",
        ["id", "clique", "signature", "home"],
    )
    candidates = tiles.mapInArrow(
        partial(_screen_candidate_batches, pruner=pruner),
        "id bigint, home bigint, partner_homes array<bigint>",
    )
    candidates = candidates.groupBy("id").agg(
        *aliased_columns(
            home="min(home)",
            partner_homes="array_distinct(flatten(collect_set(partner_homes)))",
        )
    )
    return candidates.join(
        sketches.select("id", "content", "copies", "clique", "signature"), "id"
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: Sized,
    config: SimilarityConfig,
    pruner: BayesianPruner,
) -> DataFrame:
    """Return the verified `links` (including duplicates) and smallest connected id per text and pair of home blocks."""

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles = encode_binary_column(*shingle_sets(batch["text"], config.width))
            yield batch.drop_columns("text").append_column("shingles", shingles)

    candidate_texts = lookup_join(
        texts, candidates.select("id", "content"), ["id", "content"], "semi"
    )
    candidate_texts = (
        candidate_texts.select("id", "text")
        .dropDuplicates(["id"])
        .join(candidates.frame, "id")
    )
    passthrough = ["id", "copies", "clique", "signature"]
    candidate_texts = candidate_texts.selectExpr(
        *passthrough, "0L AS bucket", "home AS block", "partner_homes", "text"
    )
    shingled = candidate_texts.mapInArrow(
        with_shingles, candidate_texts.drop("text").schema.add("shingles", "binary")
    )
    tiles = _tiles(shingled, "partner_homes", [*passthrough, "shingles"])
    verify = partial(
        _verify_candidate_batches, pruner=pruner, threshold=config.threshold
    )
    return tiles.mapInArrow(verify, "id bigint, links bigint, root bigint")


def _build_classes_from_links(verified: DataFrame, stage: Stage) -> DataFrame:
    """Return each linked text's total `links` and its `class_id`, the smallest id in its connected component."""
    forest = stage(
        verified.filter("id != root").selectExpr("id AS a", "root AS b").distinct()
    )
    components = stage(connected_components(forest).frame)
    class_ids = components.derive(
        components.frame.groupBy("component").agg(
            *aliased_columns(class_id="min(node)")
        )
    )
    classes = lookup_join(components.frame, class_ids, ["component"]).selectExpr(
        "node AS id", "class_id"
    )
    return (
        verified.groupBy("id")
        .agg(*aliased_columns(links="sum(links)"))
        .join(classes, "id")
    )


def _tiles(rows: DataFrame, other_blocks: str, columns: list[str]) -> DataFrame:
    """Replicate each row to the tiles pairing its `block` with `other_blocks` in its `bucket`, and repartition by tile."""
    tiles = rows.selectExpr(
        *columns, "bucket", "block", f"explode({other_blocks}) AS other"
    )
    tiles = tiles.select(
        *columns,
        "bucket",
        "block",
        *aliased_columns(low="least(block, other)", high="greatest(block, other)"),
    )
    return tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block", "id"
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SKETCH_BYTES):
        shingles, offsets = shingle_sets(batch["text"], width)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        signatures = encode_binary_column(
            compute_signatures(shingles, offsets).ravel(),
            np.arange(len(batch) + 1) * NUM_HASHES,
        )
        columns = [
            batch["id"],
            batch["content"],
            np.diff(offsets),
            pa.array(fingerprints),
            signatures,
        ]
        yield pa.record_batch(
            columns, ["id", "content", "size", "fingerprint", "signature"]
        )


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, tile_offsets: np.ndarray, pruner: BayesianPruner
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cross-clique pairs that pass pruning, between a tile's two blocks or within a single-block tile."""
    signatures = get_bytes_and_offsets(tiles["signature"])[0].reshape(-1, NUM_HASHES)
    clique_ids = tiles["clique"].to_numpy()
    block_offsets = group_offsets(tiles, [*_TILE_KEYS, "block"])
    is_single_block = tiles["low"].to_numpy() == tiles["high"].to_numpy()
    right_starts = np.where(
        is_single_block,
        np.arange(len(tiles)) + 1,
        block_offsets[1:][offsets_to_parent_indices(block_offsets)],
    )
    pair_counts = (
        tile_offsets[1:][offsets_to_parent_indices(tile_offsets)] - right_starts
    )
    for row_slice in slice_by_weight(pair_counts, PAIRS_PER_STEP):
        left = np.repeat(
            np.arange(row_slice.start, row_slice.stop), pair_counts[row_slice]
        )
        right = concat_ranges(right_starts[row_slice], pair_counts[row_slice])
        is_cross_clique = clique_ids[left] != clique_ids[right]
        yield pruner.survivors(
            signatures, left[is_cross_clique], right[is_cross_clique]
        )


def _screen_candidate_batches(
    batches: Iterator[pa.RecordBatch], pruner: BayesianPruner
) -> Iterator[pa.RecordBatch]:
    for tiles, tile_offsets in rebatch_by_group(batches, _TILE_KEYS):
        home_blocks, home_indices = np.unique(
            tiles["home"].to_numpy(), return_inverse=True
        )
        for left, right in _generate_candidate_pairs(tiles, tile_offsets, pruner):
            row_home_pairs = np.unique(
                np.concatenate(
                    [left << 32 | home_indices[right], right << 32 | home_indices[left]]
                )
            )
            row_indices, parent_indices = np.unique(
                row_home_pairs >> 32, return_inverse=True
            )
            partner_homes = to_list_array(
                parent_indices,
                pa.array(home_blocks[row_home_pairs & 0xFFFFFFFF]),
                len(row_indices),
            )
            yield tiles.select(["id", "home"]).take(row_indices).append_column(
                "partner_homes", partner_homes
            )


def _verify_candidate_batches(
    batches: Iterator[pa.RecordBatch], pruner: BayesianPruner, threshold: float
) -> Iterator[pa.RecordBatch]:
    for tiles, tile_offsets in rebatch_by_group(batches, _TILE_KEYS):
        shingles, set_offsets = decode_binary_column(tiles["shingles"], np.uint64)
        set_sizes = np.diff(set_offsets)
        tile_indices = offsets_to_parent_indices(tile_offsets)
        copy_counts = tiles["copies"].to_numpy()
        ids, text_indices = np.unique(tiles["id"].to_numpy(), return_inverse=True)
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left, right in _generate_candidate_pairs(tiles, tile_offsets, pruner):
            overlap = np.zeros(len(left), np.int64)
            for start, stop in pairwise(
                np.flatnonzero(
                    np.diff(tile_indices[left], prepend=-1, append=-1)
                ).tolist()
            ):
                overlap[start:stop] = intersection_sizes(
                    shingles, set_offsets, left[start:stop], right[start:stop]
                )
            is_similar = (
                overlap / (set_sizes[left] + set_sizes[right] - overlap) >= threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(link_counts, text_indices[left], copy_counts[right])
            np.add.at(link_counts, text_indices[right], copy_counts[left])
            roots = merge_labels(roots, text_indices[left], text_indices[right])
        yield pa.record_batch(
            {"id": ids, "links": link_counts, "root": ids[roots]}
        ).filter(link_counts > 0)
