"""A compact index for cosine nearest-neighbour search.

Every vector is stored a second time with one signed byte per dimension, scaled by its
own largest value, which cosine distance ignores. A search ranks all vectors by these
codes, reading a fraction of the bytes of the vectors themselves, and then ranks
the best ``candidates`` by their exact distance. No vector is left out and nothing is trained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.operators.search import cosine_topk
from cutover.sources.store import TableStore

CANDIDATES = 50
CODES = "vector_codes"


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Each vector as signed bytes; rows without a vector or with nothing but zeros are left out."""
    largest = F.array_max(F.transform(vec_col, lambda x: F.abs(x).cast("double")))
    rows = vectors.select(id_col, vec_col, largest.alias("_largest")).filter("_largest > 0")
    return rows.select(id_col, F.transform(vec_col, lambda x: F.round(x / F.col("_largest") * 127).cast("tinyint")).alias("codes"))


def table_version(table: DataFrame) -> str:
    """A text that changes when the table's files do; only their names, sizes and times are read."""
    file = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    row = file.agg(F.count("*").alias("files"), F.sum(F.xxhash64("*").cast("decimal(38,0)")).alias("hash")).first()
    return f"{row['files']}:{row['hash']}"


def current_codes(store: TableStore, vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """The stored codes of ``vectors``, a table read from files; built only when the table has changed."""
    version = table_version(vectors)
    if store.meta().get(CODES) != version:
        attempt = store.begin()
        path = store.write(attempt, CODES, vector_codes(vectors, id_col, vec_col))
        store.publish(attempt, {CODES: path}, meta={CODES: version})
    return store.read(CODES)


def approx_topk(
    codes: DataFrame,
    vectors: DataFrame,
    query: Sequence[float],
    k: int = 10,
    candidates: int = CANDIDATES,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
) -> DataFrame:
    """The k nearest of the ``candidates`` vectors whose codes lie nearest to ``query``, by exact cosine distance."""
    near = cosine_topk(codes, query, max(k, candidates), id_col, "codes").select(id_col).collect()
    return cosine_topk(vectors.filter(F.col(id_col).isin([row[0] for row in near])), query, k, id_col, vec_col)
