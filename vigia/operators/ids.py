"""Gap-free numbering of rows and keys without moving all rows to one task.

A global ``row_number() OVER (ORDER BY ...)`` makes Spark send every row to a
single partition.  Here rows are range-partitioned on the sort key (Spark
samples the key to choose balanced bounds), sorted within each partition, and
numbered by their position in the partition plus the number of rows in all
earlier partitions.  Only the per-partition counts, one row per partition, are
gathered and broadcast back.

A tie-breaker taken at the input makes every sort key distinct, so a key value
shared by many rows (such as a group of identical copies) still splits across
partitions.  Rows that differ only in the tie-breaker are identical in every
ordering column, so which of them gets which id does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.session import cut_lineage, stored

_TIE, _PART, _POS = "_order_tie", "_order_part", "_order_pos"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    conf = df.sparkSession.conf
    return int(conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(df: DataFrame, order: list[Column], id_col: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: 1..N by ``order`` (sort expressions such as
    ``F.col(c).asc_nulls_first()``), gap-free, as int."""
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id())
    keys = list(order) + [F.col(_TIE).asc()]
    n = _partitions(df, partitions)
    ranged = keyed.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # After the sort, monotonically_increasing_id() is (partition << 33) plus
    # the row's position inside its partition.
    placed = ranged.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias("_order_mid"),
    ).withColumn(_POS, F.col("_order_mid") - F.shiftleft(F.col(_PART).cast("long"), 33))
    # Sampled range bounds differ between evaluations; stored rows keep theirs,
    # so the counts below describe the very partitions that were numbered.
    placed = cut_lineage(placed)
    counts = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_order_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum("_order_n").over(before), F.lit(0)).alias("_order_offset"))
    # One row per partition: the broadcast is bounded by the partition count.
    numbered = placed.join(F.broadcast(offsets), _PART)
    ids = (F.col("_order_offset") + F.col(_POS) + 1).cast("int")
    return numbered.select(*df.columns, ids.alias(id_col))


def record_ids(df: DataFrame, order_columns: list[str], id_col: str = "id_registro",
               partitions: int | None = None) -> DataFrame:
    """Number rows 1..N by ``order_columns``, each ascending with NULL first."""
    return number_rows(df, [F.col(c).asc_nulls_first() for c in order_columns], id_col,
                       partitions)


def key_ids(df: DataFrame, key: str, id_col: str, partitions: int | None = None) -> DataFrame:
    """Dense rank of the distinct values of ``key`` (NULL first, as one value).

    Returns one row per distinct value with its id and ``n_rows``, the number
    of rows holding it.  Counting happens before the shuffle, so a value held
    by a large share of the rows costs one partial count per task.
    """
    distinct = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return number_rows(distinct, [F.col(key).asc_nulls_first()], id_col, partitions)


def attach_key_ids(df: DataFrame, key: str, id_col: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``id_col``, the dense rank of ``key``, to every row of ``df``.

    The join matches NULL to NULL.  The key table is stored first, so the
    planner knows its size: it broadcasts a small one, and otherwise shuffles
    both sides and splits a hot key's partition (skew join).
    """
    keys = stored(key_ids(df, key, id_col, partitions).select(
        F.col(key).alias("_key_value"), F.col(id_col)), "key-ids")
    joined = df.join(keys, df[key].eqNullSafe(keys["_key_value"]), "left")
    return joined.drop("_key_value")
