"""Exact top-k search by inner product over a forest of M-trees.

Vectors are hash-partitioned into trees small enough for one task. The index is a DataFrame of tree pages that can be
written and read like any other table. Queries are hash-partitioned into blocks. Each task searches one tree for one
query block, and Spark merges the per-tree results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tabgrove.llm import arrays
from tabgrove.llm.mtree import Page, TopKSearch, build_pages
from tabgrove.llm.steps import checkpoint, checkpoint_with_metrics

_PAGES_SCHEMA = (
    "tree long, page long, first_child long, ids array<long>, vectors array<long>, lifts array<double>, "
    "parent_distances array<double>, radii array<double>"
)
_HIT_COLUMNS = ("item", "query_id", "vec_id", "score")


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to floor(scale * x). Return null if the vector is null or has a null or non-finite value."""
    is_valid = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def build_index(
    vectors: DataFrame, tree_vectors: int = 2**14, page_entries: int = 128
) -> DataFrame:
    """Build M-trees from the `vec_id` and integer `vector` columns, and return one row per page.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate rows are kept.
    """

    def build_tree(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("item")
        pages = build_pages(
            partition["vec_id"].to_numpy(),
            _to_matrix(partition["vector"]),
            page_entries,
        )
        flat_pages = [page._replace(vectors=page.vectors.ravel()) for page in pages]
        page_keys = {
            "tree": [partition["part"][0].as_py()] * len(pages),
            "page": range(len(pages)),
        }
        return pa.table(
            {
                **page_keys,
                **{
                    name: list(values)
                    for name, values in zip(Page._fields, zip(*flat_pages))
                },
            }
        )

    partitioned, _ = _partition_vectors(vectors, tree_vectors)
    return checkpoint(
        partitioned.groupBy("part").applyInArrow(build_tree, _PAGES_SCHEMA)
    )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = 2**12
) -> DataFrame:
    """Return up to `k` top matches per query by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries have the same schema as the input to `build_index`, and duplicates each get their own results. Vectors
    with the query's id are excluded, and ties go to the smaller id. The job fails if scores could overflow 64 bits.
    """

    def search_tree(pages: pa.Table, block: pa.Table) -> pa.Table:
        if not len(pages) or not len(block):
            return pa.table(dict.fromkeys(_HIT_COLUMNS, pa.array([], pa.int64())))
        tree = _read_pages(pages)
        query_ids = block["vec_id"].to_numpy()
        query_idx, ids, scores = TopKSearch(
            tree, query_ids, _to_matrix(block["vector"], tree[0].vectors.shape[1]), k
        ).run()
        return pa.table(
            [block["item"].take(query_idx), query_ids[query_idx], ids, scores],
            _HIT_COLUMNS,
        )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1).cast("long")))

    partitioned, num_blocks = _partition_vectors(queries, block_queries)
    num_trees = (index.agg(F.max("tree")).first()[0] or 0) + 1
    page_groups = index.withColumn("part", explode_range(num_blocks)).groupBy(
        "tree", "part"
    )
    query_groups = partitioned.withColumn("tree", explode_range(num_trees)).groupBy(
        "tree", "part"
    )
    hits = page_groups.cogroup(query_groups).applyInArrow(
        search_tree, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    )
    rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("score"), "vec_id")
    )
    return (
        hits.withColumn("rank", rank)
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _partition_vectors(
    vectors: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with a unique id (`item`) and its hash partition (`part`), plus the partition count."""
    valid = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    typed = valid.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    numbered, (count,) = checkpoint_with_metrics(
        typed.withColumn("item", monotonically_increasing_id()), F.count("*")
    )
    num_partitions = max(math.ceil(count / rows_per_partition), 1)
    return (
        numbered.withColumn("part", pmod(xxhash64("item"), lit(num_partitions))),
        num_partitions,
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating to `width` (default: the longest vector's length)."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), width or 0)), np.int64)
    matrix[arrays.expand_runs(sizes)] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _read_pages(pages: pa.Table) -> list[Page]:
    tree = []
    for first_child, *list_fields in zip(
        *pages.sort_by("page").select(Page._fields).columns
    ):
        page = Page(
            first_child.as_py(), *(field.values.to_numpy() for field in list_fields)
        )
        tree.append(
            page._replace(
                vectors=page.vectors.reshape(
                    len(page.ids), len(page.vectors) // len(page.ids)
                )
            )
        )
    return tree
