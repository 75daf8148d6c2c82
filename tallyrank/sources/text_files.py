"""List, read and restore raw text input files."""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import cache, reduce
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, make_valid_utf8, substr, substring_index

from tallyrank.sources.filesystem import HadoopPath

# Magic bytes for each file suffix that Spark decompresses. Suffixes are case-insensitive.
_CODEC_SIGNATURES = {
    "bz2": rb"BZh[1-9](1AY&SY|\x17rE8P\x90)",
    "deflate": rb"\x78[\x01\x9c\xda]|[\x08\x18(8HXhx].*[\x00-\x08\x0e-\x1f]",
    "gz": rb"\x1f\x8b",
    "gzip": rb"\x1f\x8b",
    "lz4": rb"\x00|\x04\x22\x4d\x18",
    "snappy": rb"\x00|\xff\x06\x00\x00",
    "zst": rb"\x28\xb5\x2f\xfd",
    "zstd": rb"\x28\xb5\x2f\xfd",
}
# Spark skips files ending in "._COPYING_" and cannot open local files with a colon in the name.
_UNREADABLE_PATH_PATTERN = r"\._COPYING_$|^file:.*:[^/]*$"
# Trust the common .gz suffix to avoid reading every header in a directory of gzip files.
_SUSPECT_PATH_PATTERN = (
    rf"(?s){_UNREADABLE_PATH_PATTERN}|\.(?!gz$)(?i:{'|'.join(_CODEC_SIGNATURES)})$"
)
_HEADER_BYTES = 256
_GLOB_METACHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_lines(spark: SparkSession, inputs: str | Sequence[str]) -> DataFrame:
    """Read text files into one ``(file_name, line)`` row per line, including blank lines.

    Each input is a file, a directory (read recursively) or a glob, and must exist. A file matched
    by two inputs is read twice. Only names starting with ``_`` or ``.`` are skipped, as they
    indicate incomplete uploads.

    Lines end at LF, CRLF or CR. A leading byte order mark is dropped, and malformed UTF-8 becomes
    U+FFFD. ``.gz`` files are treated as gzip. Files with other compression suffixes are
    decompressed if their magic bytes match, and are otherwise read as plain text.
    """

    def read_input(path: str) -> DataFrame:
        suspect_df = list_files(spark, path).filter(
            F.col("path").rlike(_SUSPECT_PATH_PATTERN)
        )
        return _read_text_files(spark, [path], _find_misnamed_files(suspect_df))

    dfs = map(read_input, [inputs] if isinstance(inputs, str) else inputs)
    return reduce(DataFrame.union, dfs).drop("path")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and input-relative ``name`` of each file that ``read_lines`` reads."""
    root = HadoopPath(spark, path)
    # Names are relative to the deepest directory before any glob metacharacter.
    prefix = _GLOB_METACHARACTER.split(
        str(root) if root.is_file() else f"{str(root).rstrip('/')}/"
    )[0]
    relative_path = substr("path", lit(prefix.rindex("/") + 2))
    return (
        root.files()
        .withColumn("name", relative_path)
        .filter("NOT name RLIKE '(^|/)[_.]'")
    )


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read selected paths from ``list_files`` like ``read_lines``, adding a ``path`` column."""
    suspect_paths = [path for path in paths if re.search(_SUSPECT_PATH_PATTERN, path)]
    readable_paths = [
        path for path in paths if not re.search(_UNREADABLE_PATH_PATTERN, path)
    ]
    patterns = [_GLOB_METACHARACTER.sub(r"\\\g<0>", path) for path in readable_paths]
    if not suspect_paths:
        return _read_text_files(spark, patterns, {})
    return _read_text_files(
        spark,
        patterns,
        _find_misnamed_files(spark.createDataFrame(pa.table({"path": suspect_paths}))),
    )


def _read_text_files(
    spark: SparkSession, patterns: list[str], misnamed: dict[str, str]
) -> DataFrame:
    """Read text files, loading the ``misnamed`` ones separately through aliases."""
    # Spark already skips incomplete uploads, except those whose name contains an equals sign.
    text_df = spark.read.text(
        patterns, pathGlobFilter="[^_.]*", recursiveFileLookup=True
    )
    lines_df = _select_line_columns(
        text_df,
        _decode_file_name("_metadata.file_path"),
        _decode_file_name("_metadata.file_name"),
    )
    if not misnamed:
        return lines_df
    return lines_df.filter(~F.col("path").isin(*misnamed)).union(
        _read_with_aliases(spark, misnamed)
    )


def _find_misnamed_files(suspect_df: DataFrame) -> dict[str, str]:
    """Find files that Spark would skip, fail to open or misread because of their names.

    Maps each path to its compression suffix if that matches the content, or else to ``""``.
    Executors check the magic bytes and filter out correctly named files. Files they cannot open,
    such as on a file system that PyArrow does not support, are checked on the driver via Hadoop.
    """
    spark = suspect_df.sparkSession
    first_row = suspect_df.first()
    if first_row is None:
        return {}
    root = re.match("[^/]*(//[^/]*)?/", first_row.path)[0]
    fs_factory = HadoopPath(spark, root).arrow_opener()

    def get_verified_suffix(path: str, header: bytes) -> str:
        suffix = path.rpartition(".")[2].lower()
        signature = _CODEC_SIGNATURES.get(suffix)
        return (
            f".{suffix}" if signature and re.match(signature, header, re.DOTALL) else ""
        )

    def is_misnamed(path: str, suffix: str | None) -> bool:
        return not suffix or bool(re.search(_UNREADABLE_PATH_PATTERN, path))

    def filter_misnamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(fs_factory)

        def probe_suffix(path: str) -> str | None:
            try:
                fs, base_path = get_filesystem()
                arrow_path = f"{base_path.rstrip('/')}/{path.removeprefix(root)}"
                with fs.open_input_stream(arrow_path, compression=None) as stream:
                    return get_verified_suffix(path, stream.read(_HEADER_BYTES))
            except (OSError, pa.ArrowException):
                return None

        schema = pa.schema({"path": pa.string(), "suffix": pa.string()})
        for batch in batches:
            files = (
                {"path": path, "suffix": probe_suffix(path)}
                for path in batch["path"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [file for file in files if is_misnamed(**file)], schema
            )

    misnamed = {}
    flagged_df = suspect_df.select("path").mapInArrow(
        filter_misnamed, "path string, suffix string"
    )
    for path, suffix in flagged_df.collect():
        if suffix is None:
            suffix = get_verified_suffix(
                path, HadoopPath(spark, path).read(_HEADER_BYTES)
            )
        if is_misnamed(path, suffix):
            misnamed[path] = suffix
    return misnamed


def _read_with_aliases(
    spark: SparkSession, suffix_by_path: dict[str, str]
) -> DataFrame:
    """Read files under numeric aliases, using a ViewFS mount table scoped to this reader."""
    mount_table = uuid.uuid4().hex
    paths = list(suffix_by_path)
    aliases = [f"{index}{suffix_by_path[path]}" for index, path in enumerate(paths)]
    reader = spark.read.option(
        "fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem"
    )
    for alias, path in zip(aliases, paths):
        reader.option(
            f"fs.viewfs.mounttable.{mount_table}.link./{alias}", quote(path, ":/@")
        )
    text_df = reader.text([f"viewfs://{mount_table}/{alias}" for alias in aliases])
    path = lit(paths)[expr("int(substring_index(_metadata.file_name, '.', 1))")]
    return _select_line_columns(text_df, path, substring_index(path, "/", -1))


def _select_line_columns(
    text_df: DataFrame, path: Column, file_name: Column
) -> DataFrame:
    line = make_valid_utf8("value")
    return text_df.select(
        path.alias("path"), file_name.alias("file_name"), line.alias("line")
    )


def _decode_file_name(col: str) -> Column:
    """Decode a percent-encoded file name, preserving plus signs, which Spark does not encode."""
    return expr(
        f"IF(contains({col}, '%'), url_decode(replace({col}, '+', '%2B')), {col})"
    )


def restore_files(archive_df: DataFrame, output_dir: str) -> None:
    """Write each ``(file_name, file_bytes)`` row as a file in a new directory, byte for byte.

    Executors write each file to a temporary path and rename it when complete, so task retries
    cannot leave a partial file under its final name.
    """
    target = HadoopPath(archive_df.sparkSession, output_dir)
    target.make_folder()
    fs_factory = target.arrow_opener()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = fs_factory()
        temp_path = f"{root}/.task-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"{name!r} is not a file name")
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
        return iter(())

    result_df = archive_df.select("file_name", "file_bytes").mapInArrow(
        write_files, "file_name string"
    )
    result_df.write.format("noop").mode("append").save()
