"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

# Name prefixes of the files and folders that Spark creates in an output folder.
_SPARK_OUTPUT_PREFIXES = ("part-", ".part-", "_", "._", ".spark-staging-")


def join_path(folder: str, *names: str) -> str:
    """Join path components onto a local folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    return (
        sorted(_to_scala_seq(spark, paths).mkString("\0").split("\0")) if paths else []
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the non-empty data files under the path. Their ``content`` is only read if used."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )


def get_scanned_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file, including empty ones, from Spark's file index."""
    spark = df.sparkSession
    paths = _to_scala_seq(spark, df._jdf.inputFiles())
    encoder = _get_java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


@contextmanager
def open_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Read an optionally compressed UTF-8 file line by line. Intended for inspecting headers."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        stream_reader = _get_java_class(spark, "java.io.InputStreamReader")(
            stream, "UTF-8"
        )
        reader = _get_java_class(spark, "java.io.BufferedReader")(stream_reader)
        yield (line + "\n" for line in iter(reader.readLine, None))
    finally:
        stream.close()


def read_parquet_footer(spark: SparkSession, file: str) -> bytes:
    """Read a Parquet file's metadata footer without launching a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, file)
    size = fs.getFileStatus(hadoop_path).getLen()
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(max(size - 8, 0))
        trailer = bytes(stream.readAllBytes())
        if not trailer.endswith(b"PAR1"):
            raise ValueError(f"{file} is not a Parquet file")
        stream.seek(size - 8 - int.from_bytes(trailer[:4], "little"))
        return bytes(stream.readAllBytes())


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path exists and contains anything other than Spark output.

    Spark's overwrite mode deletes everything at the path, so fail fast on a wrong output folder.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        statuses = fs.listStatus(hadoop_path)
        _, output_glob = _resolve_hadoop_path(
            spark,
            join_path(
                escape_glob(str(path)), f"{{{','.join(_SPARK_OUTPUT_PREFIXES)}}}*"
            ),
        )
        if len(statuses) > len(fs.globStatus(output_glob) or ()):
            names = (status.getPath().getName() for status in statuses)
            name = next(
                (name for name in names if not name.startswith(_SPARK_OUTPUT_PREFIXES)),
                "it",
            )
            raise FileExistsError(
                f"Will not replace {path}: {name} is no earlier output"
            )


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. It must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(
            f"Refusing to adopt an existing folder as temporary: {path}"
        )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    """Wrap a Java array as a Scala sequence to avoid one Py4J call per element."""
    return _get_java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(array)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
