"""Typed scan of raw telemetry CSV files with their provenance.

Columns bind by position under a fixed schema; the header line is skipped,
not matched, unless the strict header check is asked for. A field that is
not a number becomes NULL in a double column and the rest of its line
survives; short lines are padded with NULL, extra fields are ignored, blank
lines are skipped.

A landing zone gathers millions of small files. Spark's file source keeps every
file name in the memory of the driver and takes milliseconds to open a file. On
mounted folders (``file:`` paths that name folders), tasks therefore list the folders
and read small files whole. Large files and all other paths go through Spark's file
source, which splits large files. Both give the same rows.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.plans.workspace import run_folder
from windward.sinks.partitions import stage

RAW_CSV_COLUMNS = ("timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output")

RAW_CSV_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("turbine_id", T.StringType(), True),
        T.StructField("wind_speed", T.DoubleType(), True),
        T.StructField("wind_direction", T.DoubleType(), True),
        T.StructField("power_output", T.DoubleType(), True),
    ]
)

# Names the standardise step needs, after the unit rename.
REQUIRED_COLUMNS = ("timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output_mw")


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Raise ``ValueError`` naming every missing column, sorted.

    Case-sensitive; types are not checked and extra columns are allowed.
    Runs on the analysed schema only, so it starts no Spark job.
    """
    present = set(df.columns)
    missing = sorted(c for c in required if c not in present)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


LINE_OPTIONS = {
    "mode": "PERMISSIVE",
    # Ids and timestamps are kept byte for byte, padding included.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Files up to this size are read whole, as one value.
SMALL_FILE_BYTES = 8 << 20
BYTES_PER_TASK = 64 << 20


def _reader(spark: SparkSession, check_header: bool):
    reader = (
        spark.read.schema(RAW_CSV_SCHEMA)
        .options(**LINE_OPTIONS)
        .option("header", True)
        .option("enforceSchema", not check_header)
        # The default buffer of a million characters is made anew for every small file.
        .option("inputBufferSize", 1 << 14)
    )
    return reader


def _mounted_folders(path: str) -> list[str]:
    """The folders that a ``file:`` path or glob names, if it names only folders."""
    if not path.startswith("file:/") or any(c in path for c in "{}[]\\"):
        return []
    found = sorted(glob.glob("/" + path[len("file:"):].lstrip("/")))
    plain = all(os.path.isdir(f) and os.path.basename(f.rstrip("/"))[0] not in "._" for f in found)
    return found if plain else []


def _list_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """``path`` and ``size`` of every visible file; folders inside have no size."""

    # Runs in Python workers: self-contained, so it pickles by value.
    def entries(batches):
        import os

        import pyarrow as pa

        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                with os.scandir(folder) as found:
                    visible = [e for e in found if e.name[0] not in "._"]
                paths = [e.path for e in visible]
                sizes = [None if e.is_dir() else e.stat().st_size for e in visible]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(paths, pa.string()), pa.array(sizes, pa.int64())], ["path", "size"]
                )

    named = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(len(folders))
    return stage(named.mapInArrow(entries, "path string, size long"), run_folder(spark, "csv-files"), "files")


def _read_whole(files: DataFrame, total_bytes: int, only_header: bool = False) -> DataFrame:
    """``source_file``, its first line as ``header``, and the ``body`` after the header.

    With ``only_header`` no more than the start of a file is read. Empty files give no row.
    """

    # Runs in Python workers: self-contained, so it pickles by value.
    def contents(batches):
        import re
        from urllib.parse import quote

        import pyarrow as pa

        illegal = re.compile(r'[\x00-\x20\x7f"#%<>?\[\\\]^`{|}]')  # in a URI
        mark = b"\xef\xbb\xbf"
        # Blank lines before the header are skipped with it.
        above = re.compile(rb"[\x00-\x20]*[^\r\n]*(\r\n|\r|\n)?")

        def rows(kept):
            names, headers, bodies = zip(*kept)
            columns = [pa.array(names, pa.string()), pa.array(headers, pa.binary()), pa.array(bodies, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["source_file", "header", "body"])

        for batch in batches:
            kept, held = [], 0
            for path in batch.column("path").to_pylist():
                with open(path, "rb") as file:
                    content = file.read(4096 if only_header else -1)
                if not content:
                    continue
                content = content.removeprefix(mark)
                header = re.match(rb"[^\r\n]*", content).group()
                body = b"" if only_header else content[above.match(content).end() :]
                kept.append(("file:" + illegal.sub(lambda c: quote(c.group()), path), header, body))
                held += len(content)
                if held > 8_000_000:
                    yield rows(kept)
                    kept, held = [], 0
            if kept:
                yield rows(kept)

    parallel = files.sparkSession.sparkContext.defaultParallelism
    dealt = files.select("path").repartition(max(parallel, total_bytes // BYTES_PER_TASK), "path")
    return dealt.mapInArrow(contents, "source_file string, header binary, body binary")


def _scan(spark: SparkSession, path: str, check_header: bool) -> DataFrame:
    """The raw columns of every data line and ``source_file``, the URI of its file."""
    columns = RAW_CSV_SCHEMA.fieldNames()

    def by_spark(paths) -> DataFrame:
        return _reader(spark, check_header).csv(paths).select(*columns, F.col("_metadata.file_path").alias("source_file"))

    folders = [] if check_header else _mounted_folders(path)
    if not folders:
        return by_spark(path)
    files = _list_files(spark, folders)
    small = (F.col("size") <= SMALL_FILE_BYTES) & F.col("path").endswith(".csv")
    nested, total = files.agg(F.count_if(F.col("size").isNull()), F.sum(F.when(small, F.col("size")))).first()
    if nested:
        return by_spark(path)
    lines = _read_whole(files.where(small), total or 0).select(
        "source_file", F.explode(F.split(F.col("body").cast("string"), "\r\n|\r|\n")).alias("line")
    )
    fields = F.from_csv("line", RAW_CSV_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " "), LINE_OPTIONS)
    # Behind a generator a line is parsed once, not for every column and filter that uses it.
    rows = lines.where(F.col("line").rlike(r"[^\x00-\x20]")).select(F.inline(F.array(fields)), "source_file")
    others = [f"file:{r.path}" for r in files.where(~small).select("path").collect()]
    return rows.unionByName(by_spark(others)) if others else rows


def scan_raw_csv(spark: SparkSession, path: str, check_header: bool = False) -> DataFrame:
    """The five raw columns of every data line, ``power_output`` renamed.

    ``path`` may be a file, a directory or a glob; one that matches nothing
    raises Spark's ``PATH_NOT_FOUND`` error. With ``check_header`` the scan
    fails on a file whose header does not name the raw columns in order.
    """
    df = _scan(spark, path, check_header).drop("source_file")
    return df.withColumnRenamed("power_output", "power_output_mw")


def read_raw(spark: SparkSession, path: str, check_header: bool = False) -> DataFrame:
    """Raw lines with provenance: the file URI and one ingestion time per run.

    ``current_timestamp()`` is evaluated once per query, so every row of a run
    carries the same stamp.
    """
    df = _scan(spark, path, check_header)
    return df.select(
        "timestamp",
        "turbine_id",
        "wind_speed",
        "wind_direction",
        F.col("power_output").alias("power_output_mw"),
        "source_file",
        F.current_timestamp().alias("ingested_at"),
    )


def stamp_ingestion(df: DataFrame) -> DataFrame:
    """Add ``ingested_at``, one instant for every row of the run."""
    return df.withColumn("ingested_at", F.current_timestamp())


def header_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: whether its first line names the raw columns in order.

    The check is one distributed pass with no per-file driver loop. On mounted
    folders only the start of each file is read.
    """
    expected = ",".join(RAW_CSV_COLUMNS)
    if folders := _mounted_folders(path):
        files = _list_files(spark, folders)
        plain = F.col("size").isNotNull() & F.col("path").endswith(".csv")
        if not files.where(~plain).head(1):
            first = _read_whole(files, 0, only_header=True)
            return first.select("source_file", (F.col("header") == F.lit(expected.encode())).alias("header_ok"))
    lines = spark.read.option("wholetext", False).text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value"),
    )
    first = (
        lines.where(F.col("block_start") == 0)
        .groupBy("source_file")
        .agg(F.min_by("value", "_pos").alias("header"))
    )
    return first.select(
        "source_file",
        (F.coalesce(F.col("header"), F.lit("")) == F.lit(expected)).alias("header_ok"),
    )
