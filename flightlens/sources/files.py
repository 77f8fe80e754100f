"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding those Spark treats as hidden."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def find_last_file_name(spark: SparkSession, folder: str, suffix: str) -> str | None:
    """Return the lexicographically last file name in ``folder`` ending in ``suffix``, or None."""
    file_system, glob_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/*{suffix}"
    )
    matches = file_system.globStatus(glob_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was created by another writer")


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    file_system, source = _resolve_hadoop_path(spark, old)
    _, target = _resolve_hadoop_path(spark, new)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not rename {old} to {new}")


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Replace the suffix ``old`` with ``new`` on a writer's output files in ``folder``."""
    for name in list_names(spark, folder):
        if name.endswith(old):
            rename(spark, f"{folder}/{name}", f"{folder}/{name.removesuffix(old)}{new}")


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of a text file, decompressing it if needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    jvm = spark._jvm
    stream = file_system.open(hadoop_path)
    try:
        codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            file_system.getConf()
        )
        if codec := codec_factory.getCodec(hadoop_path):
            stream = codec.createInputStream(stream)
        return jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        ).readLine()
    finally:
        stream.close()


def read_parquet_schema(spark: SparkSession, path: str) -> str:
    """Return the schema from a Parquet file's footer as a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(file_system.getConf(), hadoop_path)
    try:
        return reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent}/{prefix}-{uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def compute_file_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Hash the relative path, size and mtime of each file under ``path`` into a ``stamp`` column."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    relative_path = F.substring_index(
        "path", "/" + path.rstrip("/").rpartition("/")[2], -1
    )
    return files_df.select(
        F.xxhash64(relative_path, "length", "modificationTime").alias("stamp")
    )


def fingerprint(spark: SparkSession, path: str) -> int:
    """Return one hash of all file names, sizes and mtimes under ``path``. Contents are not read."""
    return (
        compute_file_fingerprints(spark, path)
        .agg(F.zeroifnull(F.bit_xor("stamp")))
        .first()[0]
    )
