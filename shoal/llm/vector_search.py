"""Approximate maximum inner product search using multi-index hashing (Norouzi, Punjani and Fleet 2012).

Each vector's binary code is split into four substrings, each indexed in its own hash table. If two codes
differ in at most r bits, they differ in at most (r - t) // 4 bits in some table t, so probing these few
values finds every code within the radius. Candidates are then ranked by their exact inner product.

The tables are partitioned into cells by the leading bits of the substring. A query probes only the cells
within its search radius, and skewed cells are salted on both sides into a grid of bounded-size tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, xxhash64

from shoal.functions.sql import in_sample, is_finite, aliased_columns, quote
from shoal.llm.batches import lengths_to_offsets, concat_ranges
from shoal.llm.binary_codes import BITS, BinaryCoder, hamming_weight, to_matrix
from shoal.operators.joins import lookup_join
from shoal.operators.ordering import top_rows
from shoal.operators.staging import Sized, scratch_tables, materialize
from shoal.session import MAX_TASKS, task_rows

NUM_HASH_TABLES = 4
SUBSTRING_BITS = BITS // NUM_HASH_TABLES

_RANKING_ORDER = "score DESC, vec_id"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_TASK_KEYS = ["table", "cell", "shard", "block"]


@dataclass(frozen=True)
class HashIndex:
    """Index of valid vectors and their binary codes, stored as rows of `id`, `vector` and `code`.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped from both the index
    and the queries. Duplicate ids are resolved by keeping the greatest vector. Short vectors are zero-padded.
    Other columns are ignored, and an empty index or query table gives an empty result.
    """

    rows: Sized
    coder: BinaryCoder
    cell_rows: int
    id_column: str
    vector_column: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        sample_rows: int = 8192,
        cell_bytes: int = 32 << 20,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "HashIndex":
        """Fit the coder on up to `sample_rows` vectors, then index all vectors. A task holds about `cell_bytes`."""
        with scratch_tables(vectors.sparkSession) as stage:
            rows = stage(
                _prepare_vectors(vectors, id_column, vector_column),
                longest="max(size(vector))",
                norm="max(norm)",
            )
            dimensions = rows.totals["longest"] or 1
            sample = to_matrix(_sample(rows, sample_rows)["vector"], dimensions)
            coder = BinaryCoder.fit(sample, rows.totals["norm"] or 1.0)
            encoded = materialize(_with_codes(rows.frame, coder, as_queries=False))
        return cls(
            encoded,
            coder,
            max(1, cell_bytes // (8 * dimensions)),
            id_column,
            vector_column,
        )

    def search(
        self,
        queries: DataFrame,
        neighbors: int = 20,
        *,
        recall: float = 0.96,
        trial_queries: int = 256,
        radius: int | None = None,
    ) -> DataFrame:
        """Return each query's approximate nearest neighbors as `query_id`, `rank`, `vec_id` and `score`.

        The row with the query's own id is excluded. `score` is the inner product in double precision, `rank`
        starts at 1, and ties go to the smaller id. Unless a Hamming `radius` is given, up to `trial_queries`
        queries are searched by brute force to find the smallest radius that achieves the target `recall`.
        Queries with fewer than `neighbors` results are retried with a larger radius until they have enough
        or the whole index has been searched.
        """
        pending = self._coded(queries)
        if self.rows.rows <= neighbors:
            radius = BITS
        elif radius is None:
            radius = self._radius_for(
                _sample(pending, trial_queries), neighbors, recall
            )

        results, radius_step = None, NUM_HASH_TABLES
        while True:
            matches = materialize(self._probe(pending, radius, neighbors))
            if radius >= BITS or matches.rows == pending.rows * neighbors:
                return (
                    matches.frame if results is None else results.union(matches.frame)
                )
            completed_ids = matches.frame.filter(f"rank = {neighbors}").select(
                "query_id"
            )
            completed_matches = matches.frame.join(completed_ids, "query_id", "semi")
            results = (
                completed_matches
                if results is None
                else results.union(completed_matches)
            )
            pending = materialize(
                pending.frame.join(completed_ids.toDF("id"), "id", "anti")
            )
            radius = radius + radius_step
            radius_step = 2 * radius_step

    def within(self, queries: DataFrame, radius: int, neighbors: int) -> DataFrame:
        """Like `search`, but the candidates are exactly the rows within Hamming distance `radius` of the query."""
        return self._probe(self._coded(queries), radius, neighbors)

    def _coded(self, queries: DataFrame) -> Sized:
        return materialize(
            _with_codes(
                _prepare_vectors(queries, self.id_column, self.vector_column),
                self.coder,
                as_queries=True,
            )
        )

    def _radius_for(self, query_sample: pa.Table, neighbors: int, recall: float) -> int:
        """Find the sample's exact neighbors by full scan and return the `recall` quantile of their Hamming distances."""
        dimensions = self.coder.dimensions
        query_ids = query_sample["id"].to_numpy()
        query_codes = query_sample["code"].to_numpy()
        query_vectors = to_matrix(query_sample["vector"], dimensions)

        def find_exact_neighbors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                ids = batch["id"].to_numpy()
                scores = query_vectors @ to_matrix(batch["vector"], dimensions).T
                top_k = min(neighbors + 1, len(ids))
                row_idx = np.argpartition(-scores, top_k - 1, axis=1)[:, :top_k].ravel()
                query_idx = np.repeat(np.arange(len(query_vectors)), top_k)
                distances = hamming_weight(
                    batch["code"].to_numpy()[row_idx] ^ query_codes[query_idx]
                )
                columns = [
                    query_ids[query_idx],
                    ids[row_idx],
                    scores[query_idx, row_idx],
                    distances,
                ]
                yield pa.record_batch(
                    columns, ["query_id", "vec_id", "score", "distance"]
                )

        candidates = self.rows.frame.mapInArrow(
            find_exact_neighbors, f"{_RESULT_SCHEMA}, distance tinyint"
        ).filter("query_id != vec_id")
        distances = (
            top_rows(candidates, ["query_id"], _RANKING_ORDER, neighbors)
            .toArrow()["distance"]
            .to_numpy()
        )
        return (
            int(np.quantile(distances, recall, method="higher"))
            if len(distances)
            else BITS
        )

    def _probe(self, queries: Sized, radius: int, neighbors: int) -> DataFrame:
        """Route each query to the cells within its search radius, then merge and rank each task's top candidates."""
        spark = queries.frame.sparkSession
        dimensions = self.coder.dimensions
        cell_bits = min(
            math.ceil(math.log2(max(self.rows.rows / self.cell_rows, 1))),
            SUBSTRING_BITS,
        )
        key_bits = SUBSTRING_BITS - cell_bits
        cell_expr = f"shiftrightunsigned(code, table * {SUBSTRING_BITS} + {key_bits}) & {(1 << cell_bits) - 1}"
        explode_tables = f"explode(sequence(0, {NUM_HASH_TABLES - 1})) AS table"
        entries = self.rows.frame.selectExpr("*", explode_tables).selectExpr(
            "*", f"{cell_expr} AS cell"
        )

        flip_masks = [
            _bit_flip_masks(cell_bits, (radius - table) // NUM_HASH_TABLES)
            for table in range(NUM_HASH_TABLES)
        ]
        table_ids = np.repeat(
            np.arange(NUM_HASH_TABLES, dtype=np.int32), list(map(len, flip_masks))
        )
        mask_lookup = Sized(
            spark.createDataFrame(
                pa.table({"table": table_ids, "flip": np.concatenate(flip_masks)})
            ),
            len(table_ids),
        )
        probes = lookup_join(
            queries.frame.selectExpr("*", explode_tables), mask_lookup, ["table"]
        )
        probes = probes.selectExpr(
            "id", "vector", "code", "table", f"({cell_expr}) ^ flip AS cell"
        )

        block_rows = min(
            task_rows(spark, queries.rows * mask_lookup.rows), self.cell_rows
        )
        shard_counts = entries.groupBy("table", "cell").agg(
            *aliased_columns(shards=f"ceil(count(*) / {self.cell_rows})")
        )
        block_counts = probes.groupBy("table", "cell").agg(
            *aliased_columns(blocks=f"ceil(count(*) / {block_rows})")
        )
        salt_counts = materialize(
            shard_counts.join(block_counts, ["table", "cell"]),
            tasks="coalesce(sum(shards * blocks), 1)",
        )
        # Probing is far more expensive than its input size suggests, so Spark must not coalesce these partitions.
        num_partitions = min(2 * salt_counts.totals["tasks"], MAX_TASKS)

        def salt_and_group(
            df: DataFrame, salt_key: str, replica_key: str
        ) -> GroupedData:
            salt_exprs = [
                f"pmod(xxhash64(id), {salt_key}s) AS {salt_key}",
                f"explode(sequence(0, {replica_key}s - 1)) AS {replica_key}",
            ]
            salted = lookup_join(df, salt_counts, ["table", "cell"]).selectExpr(
                "*", *salt_exprs
            )
            return (
                salted.select(*_TASK_KEYS, "id", "vector", "code")
                .repartition(num_partitions, *_TASK_KEYS)
                .groupBy(*_TASK_KEYS)
            )

        def probe_cell(
            task_key: tuple, index_rows: pa.Table, query_rows: pa.Table
        ) -> pa.Table:
            cell_table = _CellTable(
                index_rows,
                task_key[0].as_py(),
                task_key[1].as_py(),
                key_bits,
                dimensions,
            )
            return cell_table.nearest(query_rows, radius, neighbors)

        candidates = (
            salt_and_group(entries, "shard", "block")
            .cogroup(salt_and_group(probes, "block", "shard"))
            .applyInArrow(probe_cell, _RESULT_SCHEMA)
        )
        return top_rows(candidates, ["query_id"], _RANKING_ORDER, neighbors).select(
            "query_id", "rank", "vec_id", "score"
        )


class _CellTable:
    """Direct-address table for one cell of one hash table, keyed by the substring's remaining `key_bits` bits."""

    def __init__(
        self, rows: pa.Table, table: int, cell: int, key_bits: int, dimensions: int
    ):
        self.table = table
        self.cell = cell
        self.key_bits = key_bits
        self.dimensions = dimensions
        keys = _substring(rows["code"].to_numpy(), table) & ((1 << key_bits) - 1)
        rows = rows.take(np.argsort(keys, kind="stable"))
        self.ids = rows["id"].to_numpy()
        self.codes = rows["code"].to_numpy()
        self.vectors = to_matrix(rows["vector"], dimensions)
        self.sizes = np.bincount(keys, minlength=1 << key_bits)
        self.starts = lengths_to_offsets(self.sizes)

    def nearest(self, queries: pa.Table, radius: int, neighbors: int) -> pa.Table:
        """Probe the cell for each query and return the top `neighbors` candidates by exact inner product."""
        ids = queries["id"].to_numpy()
        codes = queries["code"].to_numpy()
        cells, keys = np.divmod(_substring(codes, self.table), 1 << self.key_bits)
        key_radii = (
            (radius - self.table) // NUM_HASH_TABLES - hamming_weight(cells ^ self.cell)
        ).tolist()
        flip_masks = {
            key_radius: _bit_flip_masks(self.key_bits, key_radius)
            for key_radius in set(key_radii)
        }

        neighbor_ids = [np.empty(0, np.int64)]
        neighbor_scores = [np.empty(0)]
        for query_idx, vector in enumerate(
            to_matrix(queries["vector"], self.dimensions)
        ):
            probe_keys = keys[query_idx] ^ flip_masks[key_radii[query_idx]]
            rows = self._first_found(
                concat_ranges(self.starts[probe_keys], self.sizes[probe_keys]),
                codes[query_idx],
                radius,
            )
            rows = rows[self.ids[rows] != ids[query_idx]]
            scores = np.einsum("ij,j->i", self.vectors[rows], vector)
            if len(rows) > neighbors:
                meets_cutoff = scores >= np.partition(scores, -neighbors)[-neighbors]
                rows = rows[meets_cutoff]
                scores = scores[meets_cutoff]
            top_indices = np.lexsort((self.ids[rows], -scores))[:neighbors]
            neighbor_ids.append(self.ids[rows[top_indices]])
            neighbor_scores.append(scores[top_indices])
        query_ids = np.repeat(
            ids, np.array([len(matches) for matches in neighbor_ids[1:]], int)
        )
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": np.concatenate(neighbor_ids),
                "score": np.concatenate(neighbor_scores),
            }
        )

    def _first_found(
        self, rows: np.ndarray, query_code: np.int64, radius: int
    ) -> np.ndarray:
        """Keep the rows within the radius that no earlier hash table matches, to avoid duplicates across tables."""
        rows = rows[hamming_weight(self.codes[rows] ^ query_code) <= radius]
        for prev_table in range(self.table):
            rows = rows[
                hamming_weight(_substring(self.codes[rows] ^ query_code, prev_table))
                > (radius - prev_table) // NUM_HASH_TABLES
            ]
        return rows


def _substring(codes: np.ndarray, table: int) -> np.ndarray:
    return (codes >> (table * SUBSTRING_BITS)) & ((1 << SUBSTRING_BITS) - 1)


def _bit_flip_masks(num_bits: int, max_flips: int) -> np.ndarray:
    """Return all masks of width `num_bits` with at most `max_flips` bits set."""
    return np.flatnonzero(hamming_weight(np.arange(1 << num_bits)) <= max_flips)


def _prepare_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    norm = f"sqrt(aggregate({quote(vector_column)}, 0D, (total, x) -> total + double(x) * double(x)))"
    rows = vectors.select(
        *aliased_columns(
            id=f"bigint({quote(id_column)})", vector=quote(vector_column), norm=norm
        )
    )
    rows = rows.filter(f"id IS NOT NULL AND {is_finite('nullif(norm, 0)')}")
    return (
        rows.groupBy("id")
        .agg(*aliased_columns(kept="max(struct(vector, norm))"))
        .select("id", "kept.*")
    )


def _sample(rows: Sized, max_rows: int) -> pa.Table:
    """Collect a deterministic sample of at most `max_rows` rows."""
    sampled = rows.frame.filter(in_sample("id", 2 * max_rows / max(rows.rows, 1)))
    return sampled.orderBy(xxhash64("id")).limit(max_rows).toArrow()


def _with_codes(rows: DataFrame, coder: BinaryCoder, as_queries: bool) -> DataFrame:
    @arrow_udf("bigint")
    def binary_code(vectors: pa.Array) -> pa.Array:
        return pa.array(coder.encode(to_matrix(vectors, coder.dimensions), as_queries))

    return rows.select("id", "vector", binary_code("vector").alias("code"))
