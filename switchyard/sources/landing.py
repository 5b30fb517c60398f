"""Landing files of JSON lines into bronze tables.

A landing feed is a set of files, one JSON document per line. Two readers produce the same
line-level shape, ``line, _source_file, _landed_at, _line_number``:

* ``landing_lines`` reads a table of already-landed lines (``file_path, line_number,
  landed_at, line``), as kept by a landing zone that records when each file arrived;
* ``landing_table_stream`` reads such a table as a stream of newly landed lines;
* ``landing_lines_stream`` reads the raw files as a stream, taking the path and arrival time
  from the file metadata.

``land_json`` then applies a declared schema with rescue (bronze tables of typed feeds);
``land_semistructured`` keeps each line whole as a VARIANT; ``load_reference`` reads small
lookup files under a fixed schema without rescue. Blank lines are skipped everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.functions.json_rescue import JSON_OPTIONS, only_object, parse_with_rescue

# Provenance columns carried from the landing zone. The ordering columns let event-time
# jobs replay arrivals in the order a file stream would have seen them.
SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"
LANDED_AT = "_landed_at"
LINE_NUMBER = "_line_number"
ORDER_COLUMNS = [LANDED_AT, SOURCE_FILE, LINE_NUMBER]


def _non_blank(line: Column) -> Column:
    return ~line.rlike(r"^\s*$")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when its input yields fewer splits than the
    cluster has slots (for example one small file with a single row group), so that JSON
    parsing runs in parallel. Large inputs already have many splits and are left alone,
    so no shuffle is added where it would cost."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def landing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a landing table (``file_path, line_number, landed_at, line``), blank lines
    dropped, renamed to the line-level shape."""
    df = spread(spark.read.parquet(path))
    return df.where(_non_blank(F.col("line"))).select(
        F.col("line"),
        F.col("file_path").alias(SOURCE_FILE),
        F.col("landed_at").alias(LANDED_AT),
        F.col("line_number").alias(LINE_NUMBER),
    )


LANDING_SCHEMA = "file_path string, line_number int, landed_at timestamp, line string"


def landing_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a landing table that grows by appended files, as a stream: each run of the
    consuming query reads only what was appended since its last one."""
    df = spark.readStream.schema(LANDING_SCHEMA).parquet(path)
    return df.where(_non_blank(F.col("line"))).select(
        F.col("line"),
        F.col("file_path").alias(SOURCE_FILE),
        F.col("landed_at").alias(LANDED_AT),
        F.col("line_number").alias(LINE_NUMBER),
    )


def landing_lines_stream(
    spark: SparkSession,
    directory: str,
    max_files_per_trigger: int | None = None,
    relative_to: str | None = None,
    line_numbers: bool = False,
) -> DataFrame:
    """Raw landing files as a stream of lines. Only files not yet recorded in the
    checkpoint of the consuming query are read, so a rerun picks up new files only.

    ``_landed_at`` is the file's modification time (when it arrived). With
    ``relative_to``, ``_source_file`` is the path below that folder. With
    ``line_numbers``, each file is read whole and split into numbered lines, so rows can
    be ordered as they appear in the file; this suits landing files of bounded size, as
    written by batching producers."""
    # Landing folders nest (feed/date/file), so list them recursively.
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if line_numbers:
        reader = reader.option("wholetext", "true")
    df = reader.load(directory)
    path = F.col("_metadata.file_path")
    if relative_to:
        root = relative_to.rstrip("/").removeprefix("file:")
        path = F.regexp_replace(path, r"^.*?\Q" + root + r"\E/", "")
    meta = [path.alias(SOURCE_FILE), F.col("_metadata.file_modification_time").alias(LANDED_AT)]
    if line_numbers:
        split = df.select(
            F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("_pos", "line"), *meta
        )
        numbered = split.withColumn(LINE_NUMBER, (F.col("_pos") + 1).cast("int")).drop("_pos")
        return numbered.where(_non_blank(F.col("line"))).select(
            "line", SOURCE_FILE, LANDED_AT, LINE_NUMBER
        )
    return df.where(_non_blank(F.col("value"))).select(
        F.col("value").alias("line"), *meta, F.lit(None).cast("int").alias(LINE_NUMBER)
    )


def land_json(lines: DataFrame, schema: T.StructType, keep_order: bool = True) -> DataFrame:
    """Bronze rows of a typed feed: declared fields, ``_rescued_data``, ``_source_file``,
    ``_ingested_at``. Narrow: no shuffle, works on batch and streaming input alike."""
    extra = [LANDED_AT, LINE_NUMBER] if keep_order else []
    stamped = lines.withColumn(INGESTED_AT, F.current_timestamp())
    return parse_with_rescue(stamped, "line", schema, [SOURCE_FILE, INGESTED_AT, *extra])


def land_semistructured(lines: DataFrame, keep_order: bool = True) -> DataFrame:
    """Bronze rows of a free-form feed: the whole line as VARIANT ``raw_event`` (NULL when it
    is not valid JSON or an object repeats a key), plus provenance."""
    extra = [F.col(LANDED_AT), F.col(LINE_NUMBER)] if keep_order else []
    return lines.select(
        F.try_parse_json(F.col("line")).alias("raw_event"),
        F.col(SOURCE_FILE),
        F.current_timestamp().alias(INGESTED_AT),
        *extra,
    )


def load_reference(lines: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """A small lookup table under a fixed schema, without rescue. A line that is not a JSON
    object gives a row with all fields NULL. Columns of ``lines`` to ``keep`` follow the fields."""
    parsed = F.from_json(only_object(F.col("line")), schema, JSON_OPTIONS)
    return lines.select(*[parsed.getField(f.name).alias(f.name) for f in schema.fields], *keep)
