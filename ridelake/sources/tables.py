"""Parquet tables: scan, append, overwrite and insert-only append.

Paths are plain Hadoop paths (local, HDFS or an object store).  Existence
checks use the Hadoop FileSystem of the session, so a missing or empty table
is told apart from one that cannot be read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelake.operators.clean import only_new


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath


def _has_data(fs, hpath) -> bool:
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        if st.isDirectory():
            if _has_data(fs, st.getPath()):
                return True
        else:
            return True
    return False


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one data file."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    if not fs.getFileStatus(hpath).isDirectory():
        return True
    return _has_data(fs, hpath)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished (its _SUCCESS marker exists)."""
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` (none if it does not exist), sorted by name."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = [st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted(out)


def batch_folder(path: str, batch_id: int) -> str:
    """The folder of one micro-batch in a table that streams write."""
    return f"{path}/batch_id={batch_id:09d}"


def merged_folder(path: str, last: int) -> str:
    """The folder that stands for all micro-batches up to ``last``."""
    return f"{path}/merged_to={last:09d}"


def batch_number(folder: str) -> int:
    """The micro-batch of a folder, or the last one merged into it."""
    return int(folder.rsplit("=", 1)[1])


def batches_before(spark: SparkSession, path: str, batch_id: int | None = None) -> list[str]:
    """The folders holding such a table's finished micro-batches, or those before ``batch_id``.

    These are the newest finished merge and the batches after it.
    """
    found = [d for d in list_dirs(spark, path) if batch_id is None or batch_number(d) < batch_id]
    merges = [d for d in found if "/merged_to=" in d]
    merge = next((d for d in reversed(merges) if committed(spark, d)), None)
    since = -1 if merge is None else batch_number(merge)
    batches = [d for d in found if d not in merges and batch_number(d) > since and committed(spark, d)]
    return batches if merge is None else [merge, *batches]


def merge_batches(
    spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows, batch_id: int | None = None
) -> None:
    """Merge a table's finished micro-batches, or those before ``batch_id``, into one folder.

    Readers use the merge once it is finished, and until then the batches, so
    they miss nothing while it is written, and one that was broken off is
    written anew.  The merged batches stay, because a reader may still be at
    them and a restarted query may repeat its last one; nobody reads them
    later, so a storage rule may expire them.
    """
    folders = batches_before(spark, path, batch_id)
    if len(folders) > 1:
        rows = combine(spark.read.parquet(*folders)).hint("rebalance")
        overwrite_table(rows, merged_folder(path, batch_number(folders[-1])))


def work_root(spark: SparkSession) -> str:
    """The shared folder this session keeps intermediate tables in.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the
    context's checkpoint directory).  Only a local-mode session without one
    gets a fresh local folder, because there the machine is the cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="ridelake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet table; pass ``schema`` for partitioned or possibly empty tables."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_folders(spark: SparkSession, folders: Sequence[str], schema: StructType | str) -> DataFrame:
    """The rows of several Parquet folders; an empty table, made without Python workers, if there are none."""
    return spark.read.schema(schema).parquet(*folders)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_folders(spark, [path] if table_exists(spark, path) else [], schema)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def append_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("month", "day")) -> None:
    """Append partitioned by ``by``; a NULL value lands in the default partition.

    The rebalance hint lets adaptive execution split a crowded partition value
    over several writers and merge sparse ones, so files stay near the target
    size whatever the skew of the partition columns.
    """
    df.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: Sequence[str] = ("month", "day")) -> None:
    """Replace the partitions that ``df`` has rows for, whole; the others stay as they are."""
    df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def append_new(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    schema: StructType | None = None,
    null_keys: bool = True,
) -> None:
    """Insert-only append: write rows whose key is not stored yet.

    A missing or empty target is a first run and takes everything; any other
    failure to read it propagates.  NULL keys match stored NULL keys, so a
    NULL member is stored once; ``null_keys=False`` says that there are none.
    The input is not deduplicated here.  The
    column order of ``df`` is kept.  One writer at a time: the anti-join and
    the append are not one transaction.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        existing = read_table(spark, path, schema)
        df = only_new(df, existing, keys, null_keys)
    if partition_by:
        append_partitioned(df, path, partition_by)
    else:
        append_table(df, path)


def register_tables(spark: SparkSession, tables: Mapping[str, str]) -> None:
    """Register Parquet folders as temporary views under the given names."""
    for name, path in tables.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
