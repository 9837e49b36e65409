"""Writing and reading the library's Parquet tables, and upserts by natural key.

Tables live under a folder the caller names.  Jobs that need a scratch
location take it from the session's ``spark.checkpoint.dir``, which on a
cluster names shared storage; a machine-local folder would not survive the
loss of an executor.  Every run writes into a fresh sub-folder of its own and
never removes anything it did not create.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/queuelens/{job}/{uuid.uuid4().hex}"


#: Stored bytes whose rows one task sorts: about 400,000 snapshots.
BYTES_PER_TASK = 4 << 20


def spread_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into as many partitions as its stored input needs.

    The session's number of shuffle partitions is fixed, and Spark merges small ones up to a
    size that is large once rows are unpacked and sorted, so a task would grow with the table.
    Once there is more than a task's worth for every core, the size of the files behind ``df``
    decides; it is read from their listing, not from their content.
    """
    # Listed names are encoded as URLs, and a reader takes them for patterns.
    files = [re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(name)) for name in df.inputFiles()]
    every = len(files) // 32 + 1  # sizes of some files tell the size of many, without a listing job
    spark = df.sparkSession
    stored = 0
    if files:
        stored = spark.read.format("binaryFile").load(files[::every]).agg(F.sum("length")).first()[0] or 0
    tasks = stored * every // BYTES_PER_TASK
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if tasks <= min(partitions, spark.sparkContext.defaultParallelism):
        return df.repartition(*keys)
    return df.repartition(max(tasks, partitions), *keys)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    sort_cols: list[str] | None = None,
    mode: str = "overwrite",
    ranged: bool = False,
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_col``.

    Rows are gathered by the partition column before writing, a large value in
    several tasks and files, and each file is sorted for reads by the sort columns.
    ``ranged`` also gives every file a range of its own in that order; for that, ``df``
    is worked out twice, so it suits stored rows rather than results.
    """
    order = [partition_col, *(sort_cols or [])]
    if ranged:
        df = df.repartitionByRange(*[F.col(c).asc_nulls_last() for c in order])
    else:
        df = df.hint("rebalance", partition_col)
    df = df.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in order])
    df.write.mode(mode).partitionBy(partition_col).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by this module with its declared schema and column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def try_read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """As :func:`read_table`, or None when nothing has been written at ``path`` yet.

    Any other failure is raised: taken for a missing table, it would let an
    upsert overwrite stored rows.
    """
    try:
        return read_table(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def pick_winner(rows: DataFrame, keys: list[str], order: list[Column | str], descending: bool = True) -> DataFrame:
    """One row per key (nulls equal): the row with the greatest (or least) ``order``.

    A ``max`` over a struct of the order columns followed by every other
    column, so the reduction is a partial aggregate and ties resolve the
    same way on every run.
    """
    # Columns named in the order are not carried a second time.
    fields = [F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c) for c in rows.columns if c not in keys and c not in [o for o in order if isinstance(o, str)]]
    agg = F.max if descending else F.min
    out = rows.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_w"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in rows.columns])


def upsert_partitions(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    keys: list[str],
    order: list[Column | str],
    partition_col: str,
    staging: str,
    replace_keys: DataFrame | None = None,
) -> None:
    """Merge ``rows`` into the table at ``path``, rewriting only the partitions they touch.

    Within touched partitions the winner per key follows ``order`` (see
    :func:`pick_winner`), so re-applying the same rows changes nothing.
    When ``replace_keys`` is given, existing rows whose key columns match it
    are dropped first, so those groups are replaced rather than merged.
    Against a stored table, the winners among ``rows`` are computed once, into a folder beside
    ``staging``, and read from there.  The merged partitions are written to ``staging`` first and then swapped in
    with a dynamic partition overwrite, because Spark cannot overwrite a path
    it is reading in the same job.  A new table is written straight to ``path``.
    """
    existing = try_read_table(spark, path, schema)
    rows = pick_winner(rows.select(*[f.name for f in schema.fields]), keys, order)
    sort_cols = [k for k in keys if k != partition_col]
    if existing is None:
        write_partitioned(rows, path, partition_col, sort_cols)
        return
    incoming = f"{staging}_incoming"
    rows.write.mode("overwrite").parquet(incoming)
    rows = spark.read.schema(rows.schema).parquet(incoming)
    touched = rows.select(partition_col).distinct()
    current = existing.join(touched, existing[partition_col].eqNullSafe(touched[partition_col]), "left_semi")
    if replace_keys is not None:
        rk = replace_keys.columns
        cond = [current[k].eqNullSafe(replace_keys[k]) for k in rk]
        current = current.join(replace_keys, cond, "left_anti")
    merged = pick_winner(current.unionByName(rows), keys, order)
    write_partitioned(merged, staging, partition_col, sort_cols)
    staged = read_table(spark, staging, schema)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


#: Column marking the placeholder row that keeps a touched partition present when it has no rows left.
MARKER = "_partition_marker"


def read_live(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table maintained by :func:`replace_partitions`, without its placeholder rows."""
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField(MARKER, T.BooleanType())])).parquet(path)
    return df.filter(F.col(MARKER).isNull()).select(*[f.name for f in schema.fields])


def replace_partitions(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    group_keys: list[str],
    groups: DataFrame,
    partition_col: str,
    staging: str,
) -> None:
    """Replace every row of the given groups in the table at ``path`` by ``rows``.

    ``groups`` lists the groups (by ``group_keys``, nulls equal) being
    replaced, including groups that now have no rows at all.  Only partitions
    holding such groups are rewritten.  Each rewritten partition also gets one
    placeholder row, so that a partition whose groups all vanished is still
    overwritten; :func:`read_live` drops placeholders.  A new table is written straight to ``path``.
    """
    columns = [f.name for f in schema.fields]
    full = T.StructType(schema.fields + [T.StructField(MARKER, T.BooleanType())])
    rows = rows.select(*columns).withColumn(MARKER, F.lit(None).cast("boolean"))
    touched = groups.select(partition_col).distinct()
    markers = touched.select(
        *[(F.col(c) if c == partition_col else F.lit(None).cast(schema[c].dataType)).alias(c) for c in columns],
        F.lit(True).alias(MARKER),
    )
    existing = try_read_table(spark, path, full)
    merged = rows.unionByName(markers)
    sort_cols = [k for k in group_keys if k != partition_col]
    if existing is None:
        write_partitioned(merged, path, partition_col, sort_cols)
        return
    current = existing.filter(F.col(MARKER).isNull())
    current = current.join(touched, current[partition_col].eqNullSafe(touched[partition_col]), "left_semi")
    cond = [current[k].eqNullSafe(groups[k]) for k in group_keys]
    merged = current.join(groups, cond, "left_anti").select(*full.fieldNames()).unionByName(merged)
    write_partitioned(merged, staging, partition_col, sort_cols)
    staged = read_table(spark, staging, full)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
