"""File utilities for Hadoop-compatible file systems, and write strategies for updating stored tables."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from leeway.errors import LeewayError, SizeLimitError
from leeway.session import create_small_dataframe

MAX_DOCUMENT_BYTES = 256 << 20
MAX_PARTITIONS = 1_000_000


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """Return whether ``path`` is partitioned by ``column``. Only the first non-hidden entry is checked."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    while entries is not None and entries.hasNext():
        if (name := entries.next().getPath().getName())[0] not in "._":
            return name.startswith(f"{column}=")
    return False


def get_file_sizes_bounded(
    spark: SparkSession, path: str, max_entries: int
) -> dict[str, int]:
    """Return each data file's size, or an empty dict if ``path`` has subdirectories or exceeds ``max_entries``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    if len(entries) > max_entries or any(entry.isDirectory() for entry in entries):
        return {}
    return {
        entry.getPath().toString(): entry.getLen()
        for entry in entries
        if entry.getPath().getName()[0] not in "._"
    }


def count_row_groups(spark: SparkSession, parquet_file: str) -> int:
    """Count the row groups in a Parquet file, which is the upper bound on its read parallelism."""
    fs, hadoop_path = _resolve_hadoop_path(spark, parquet_file)
    parquet = spark.sparkContext._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def read_document(spark: SparkSession, path: str) -> str:
    """Read a small text document from a single file or by concatenating a directory's part files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getContentSummary(hadoop_path).getLength() > MAX_DOCUMENT_BYTES:
        raise SizeLimitError(f"{path} is larger than {MAX_DOCUMENT_BYTES} bytes")
    content = bytearray()
    for part_file in glob_paths(spark, f"{path}/part-*") or [path]:
        with closing(fs.open(_resolve_hadoop_path(spark, part_file)[1])) as stream:
            content += stream.readAllBytes()
    return content.decode()


def write_document(spark: SparkSession, path: str, text: str) -> None:
    """Write a small document to a hidden temporary file, then rename it so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


def read_or_empty(
    spark: SparkSession,
    path: str | None,
    schema: str | StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if the table does not exist."""
    if path is None or not exists(spark, path):
        return create_small_dataframe(
            spark, [], schema if isinstance(schema, str) else schema.toDDL()
        )
    return spark.read.load(path, file_format, schema, **options)


def read_incremental_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table stored as one directory per increment, or return an empty DataFrame if there are none."""
    return read_or_empty(
        spark, path, schema, file_format, recursiveFileLookup="true", **options
    )


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if the directory contains anything other than Spark output."""
    fs, all_files_glob = _resolve_hadoop_path(rows.sparkSession, f"{path}/*")
    _, spark_files_glob = _resolve_hadoop_path(
        rows.sparkSession, f"{path}/{{part-,_,.}}*"
    )
    if len(fs.globStatus(all_files_glob) or ()) > len(
        fs.globStatus(spark_files_glob) or ()
    ):
        raise LeewayError(
            f"{path} holds files that no job wrote, so it is not replaced"
        )
    return rows.write.mode("overwrite")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    safe_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_new(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    file_format: str = "parquet",
    options: Mapping | None = None,
) -> DataFrame:
    """Append rows whose keys are not yet in the table, so reruns are idempotent. Return the full table."""
    spark, options = rows.sparkSession, options or {}
    existing_df = read_or_empty(spark, path, rows.schema, file_format, **options)
    new_df = rows.join(existing_df.select(*keys), list(keys), "left_anti").select(
        rows.columns
    )
    new_df.write.save(path, file_format, mode="append", **options)
    return read_or_empty(spark, path, rows.schema, file_format, **options)


def get_current_generation(spark: SparkSession, path: str) -> str | None:
    """Return the directory of a versioned table's latest committed generation, or ``None`` if there is none."""
    markers = glob_paths(spark, f"{path}/generation-*/_COMPLETE")
    return markers[-1].removesuffix("/_COMPLETE") if markers else None


def write_generation(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> str:
    """Write a new generation with ``write_fn``, commit it as the current one and return its directory.

    A merge reads the table it replaces, so writing to a separate directory prevents data loss if the merge fails.
    """
    generation_ids = [
        int(directory.rpartition("-")[2])
        for directory in glob_paths(spark, f"{path}/generation-*")
    ]
    generation_dir = f"{path}/generation-{max(generation_ids, default=0) + 1:08d}"
    write_fn(generation_dir)
    write_document(spark, f"{generation_dir}/_COMPLETE", "")
    return generation_dir


def get_partition_paths(
    spark: SparkSession, generation_dir: str | None
) -> dict[int, str]:
    """Map each partition in the manifest to the directory of the generation that last wrote it."""
    if generation_dir is None:
        return {}
    path = generation_dir.rpartition("/")[0]
    manifest = json.loads(read_document(spark, f"{generation_dir}/_PARTS"))
    return {int(partition): f"{path}/{name}" for partition, name in manifest.items()}


def overwrite_partitions(
    spark: SparkSession,
    path: str,
    partitions: Iterable[int],
    write_fn: Callable[[str], object],
) -> None:
    """Write the given partitions to a new generation with ``write_fn``. Other partitions keep their existing files."""

    def write_with_manifest(generation_dir: str) -> None:
        write_fn(generation_dir)
        partition_paths = get_partition_paths(
            spark, get_current_generation(spark, path)
        ) | dict.fromkeys(partitions, generation_dir)
        manifest = {
            partition: directory.rpartition("/")[2]
            for partition, directory in partition_paths.items()
        }
        write_document(spark, f"{generation_dir}/_PARTS", json.dumps(manifest))

    write_generation(spark, path, write_with_manifest)


def claim_ownership(spark: SparkSession, path: str, stream: str) -> None:
    """Make a stream the table's only writer. Increments are named by epoch, so two streams would overwrite each other."""
    require_no_other_owner(spark, path, stream)
    if not exists(spark, f"{path}/_OWNER"):
        write_document(spark, f"{path}/_OWNER", stream)


def require_no_other_owner(spark: SparkSession, path: str, stream: str) -> None:
    if (
        exists(spark, f"{path}/_OWNER")
        and (owner := read_document(spark, f"{path}/_OWNER")) != stream
    ):
        raise LeewayError(
            f"{path} is written by the stream {owner}, so {stream} needs a deployment of its own"
        )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
