"""Maximum inner product search using binary quantization with a random rotation (Gao and Long, 2024).

Each vector's residual from the centroid is randomly rotated and quantized to its sign bits. Together with two scalars,
the residual's norm and its cosine similarity to the sign vector, the packed bits give an unbiased estimate of any
inner product and an error bound. A vector is rescored exactly only if its upper bound reaches the best exact scores
so far.

Every row is indexed. Query blocks are cogrouped with index blocks, so task memory does not grow with either input.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from orderwake.llm.tables import materialize

_INDEX_SCHEMA = (
    "vec_id long, vector array<double>, code binary, length double, alignment double"
)
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
# Limits how many estimates, or vector components for exact scoring, are held in memory at once.
_MAX_WORKING_VALUES = 1 << 20
# Widens every bound relative to the score magnitude, so that rounding errors cannot prune a tied candidate.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer for residuals from `centroid`.

    `rotation` holds only the rows of a random orthogonal matrix that are needed to rotate a zero-padded vector.
    """

    centroid: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, bits: int, seed: int) -> "Quantizer":
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, len(centroid)))
        )
        return cls(centroid, (q * np.sign(np.diag(r))).T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, residual norm, and cosine between its rotated residual and signs."""
        directions, norms = self.rotated(vectors)
        alignments = np.abs(directions).sum(axis=1) / np.sqrt(directions.shape[1])
        return (
            np.packbits(directions > 0, axis=1),
            norms,
            np.where(alignments > 0, alignments, 1.0),
        )

    def rotated(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's residual from the centroid as a rotated unit vector and a norm."""
        residuals = vectors - self.centroid
        norms = np.linalg.norm(residuals, axis=1)
        return (
            residuals / np.where(norms > 0, norms, 1.0)[:, None]
        ) @ self.rotation, norms


@dataclass(frozen=True)
class BinaryQuantizedIndex:
    """A materialized table of `size` vectors with their binary codes, and the quantizer that encoded them."""

    codes: DataFrame
    size: int
    quantizer: Quantizer


def build_index(
    embeddings: DataFrame, bits: int = 512, seed: int = 0
) -> BinaryQuantizedIndex:
    """Index the valid `vec_id` and `embedding` rows, using at least `bits` bits and at least one bit per dimension.

    A row is invalid if its id is null, or if its vector is null, is all zeros, has a null or non-finite component, or
    does not have the most common dimension (the smallest, on a tie). Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Other columns are ignored. Empty input produces an empty index.
    """
    cleaned = materialize(_clean_embeddings(embeddings))
    dimension_mode = (
        cleaned.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimension, n_vectors = dimension_mode or (0, 0)
    vectors = cleaned.filter(F.size("vector") == dimension)
    means = (
        vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(avg("col").alias("mean"))
        .toArrow()
    )
    quantizer = Quantizer.around(
        means.sort_by("pos")["mean"].to_numpy(),
        64 * ceil(max(bits, dimension, 1) / 64),
        seed,
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, norms, alignments = quantizer.encode(_to_matrix(batch["vector"]))
            code_columns = {
                "code": [code.tobytes() for code in codes],
                "length": norms,
                "alignment": alignments,
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"]} | code_columns
            )

    return BinaryQuantizedIndex(
        materialize(vectors.mapInArrow(encode_batches, _INDEX_SCHEMA)),
        n_vectors,
        quantizer,
    )


def search(
    index: BinaryQuantizedIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 2.5,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `k` matches by inner product: `query_id`, one-based `rank`, `vec_id` and exact `score`.

    `queries` must have `vec_id` and `embedding` columns; invalid rows (see `build_index`) are skipped. A query never
    matches its own id. Ties go to the smaller id, and if there are fewer than `k` candidates, all are returned. The
    error bound is `confidence` standard deviations; a true neighbour is missed only if its estimation error exceeds it.
    """
    if k < 1:
        raise ValueError("k must be positive")
    quantizer = index.quantizer
    valid_queries = materialize(
        _clean_embeddings(queries).filter(F.size("vector") == len(quantizer.centroid))
    )
    n_query_blocks, n_index_blocks = (
        max(ceil(n_rows / block_rows), 1)
        for n_rows in (valid_queries.count(), index.size)
    )
    valid_queries = valid_queries.withColumn(
        "query_block", _hash_block_id(n_query_blocks)
    ).withColumn("index_block", _explode_block_ids(n_index_blocks))
    codes = index.codes.withColumn("index_block", _hash_block_id(n_index_blocks))
    codes = codes.withColumn("query_block", _explode_block_ids(n_query_blocks))

    def search_block(query_table: pa.Table, entries: pa.Table) -> pa.Table:
        if not (len(query_table) and len(entries)):
            return _MATCH_SCHEMA.empty_table()
        block = IndexBlock(entries, quantizer)
        chunk_size = ceil(_MAX_WORKING_VALUES / len(entries))
        chunks = (
            query_table[start : start + chunk_size]
            for start in range(0, len(query_table), chunk_size)
        )
        return pa.concat_tables(block.nearest(chunk, k, confidence) for chunk in chunks)

    block_keys = ["query_block", "index_block"]
    matches = valid_queries.groupBy(*block_keys).cogroup(codes.groupBy(*block_keys))
    matches = matches.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class IndexBlock:
    """A block of index rows, unpacked for in-memory search."""

    def __init__(self, entries: pa.Table, quantizer: Quantizer):
        self._quantizer = quantizer
        self._ids = entries["vec_id"].to_numpy()
        self._vectors = _to_matrix(entries["vector"])
        codes = np.frombuffer(b"".join(entries["code"].to_pylist()), np.uint8).reshape(
            len(entries), -1
        )
        self._signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        norms = entries["length"].to_numpy()
        alignments = entries["alignment"].to_numpy()
        bits = self._signs.shape[1]
        self._scales = norms / (alignments * np.sqrt(bits))
        self._deviations = norms * np.sqrt(
            np.maximum(alignments**-2 - 1, 0) / (bits - 1)
        )
        self._centroid_scores = (
            self._vectors - quantizer.centroid
        ) @ quantizer.centroid

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product and the standard deviation of its error for each query-row pair."""
        directions, norms = self._quantizer.rotated(queries)
        residual_products = (directions.astype(np.float32) @ self._signs.T) * np.outer(
            norms, self._scales
        )
        centroid_terms = np.add.outer(
            queries @ self._quantizer.centroid, self._centroid_scores
        )
        return residual_products + centroid_terms, np.outer(norms, self._deviations)

    def nearest(self, query_table: pa.Table, k: int, confidence: float) -> pa.Table:
        """Return each query's top `k` rows. The exact scores of the top estimates set the pruning threshold."""
        query_ids = query_table["vec_id"].to_numpy()
        queries = _to_matrix(query_table["vector"])
        estimates, std_devs = self.estimate(queries)
        # Take one extra row, since the shortlist may include the query itself.
        shortlist_size = min(k + 1, len(self._ids))
        shortlist = np.argpartition(estimates, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ]
        shortlist_scores = self._scores(
            queries, np.arange(len(queries)).repeat(shortlist_size), shortlist.ravel()
        ).reshape(-1, shortlist_size)
        tolerance = (
            _ROUNDING_TOLERANCE
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(self._quantizer.centroid)
        )
        is_candidate = (
            estimates + confidence * std_devs
            >= (shortlist_scores.min(axis=1) - tolerance)[:, None]
        )
        np.put_along_axis(is_candidate, shortlist, True, axis=1)

        query_indices, row_indices = np.nonzero(
            is_candidate & (query_ids[:, None] != self._ids)
        )
        scores = self._scores(queries, query_indices, row_indices)
        order = np.lexsort((self._ids[row_indices], -scores, query_indices))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < k
        ]
        return pa.table(
            [
                query_ids[query_indices[top_k]],
                self._ids[row_indices[top_k]],
                scores[top_k],
            ],
            schema=_MATCH_SCHEMA,
        )

    def _scores(
        self, queries: np.ndarray, query_indices: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products, summing components in order so that equal vectors get identical scores."""
        chunks = np.array_split(
            np.arange(len(row_indices)),
            len(row_indices) * queries.shape[1] // _MAX_WORKING_VALUES + 1,
        )
        products = (
            queries[query_indices[chunk]] * self._vectors[row_indices[chunk]]
            for chunk in chunks
        )
        return np.concatenate(
            [terms.cumsum(axis=1)[:, -1].copy() for terms in products]
        )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_rows = embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
