"""CSV readers and writers.

There are two ingestion paths. ``read_feed_csv`` reads files of any size that share one header and
splits them across tasks. It does not support uploads whose columns vary by sender. For those, use
``read_uploads`` and ``parse_uploads``, which read each file as one row and resolve its columns from
its own header, in a single pass without a shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linestate.operators.cleaning import require_columns
from linestate.schema import FEED_COLUMNS
from linestate.sources.folders import Folder

# Required header names, in the same order as the feed columns they map to.
REQUIRED_HEADERS = ("production_line_id", "status", "timestamp")

# Field values that are read as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# RFC 4180: a quote is escaped by doubling it, and spaces and backslashes are literal text.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}")?+{_UNQUOTED_TEXT_PATTERN}'
_DATA_RECORD_PATTERN = rf"(?<=\n)(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_AFTER_COMMA_PATTERN = rf',((?:{_QUOTED_PREFIX_PATTERN}"?)?+[^,]*+)'
_WELL_FORMED_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"|[^,"]*+)'
_MULTILINE_START_PATTERN = (
    rf"\A(?:{_WELL_FORMED_FIELD_PATTERN},)*+{_QUOTED_PREFIX_PATTERN}\z"
)
_MULTILINE_END_PATTERN = rf'\A(?:[^"]++|"")*+"(?:,{_WELL_FORMED_FIELD_PATTERN})*+\r?\z'
_QUOTED_CR_PATTERN = r'\A(?:[^"]*+"[^"\r]*+")*+[^"]*+"[^"\r]*+\r'


def _null_if_missing(value: Column, null_words: Sequence[str] = NULL_TOKENS) -> Column:
    return F.when(~value.isin(list(null_words)), value)


def _has_odd_quotes() -> Column:
    return F.regexp_count("value", F.lit('"')) % 2 == 1


def _fail_unless(condition: Column, message: str) -> Column:
    """Return a predicate that keeps every row but fails the job if any violates the condition."""
    return F.assert_true(condition, F.concat("file", F.lit(f": {message}"))).isNull()


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records whose quoted fields span multiple lines, even across file splits.

    A line with an odd number of quotes opens a multiline record, and the next such line closes it.
    A running count of these lines, across splits and then within each, maps lines to records.
    """
    indexed_lines = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
        _has_odd_quotes().cast("long").alias("odd"),
        "value",
    )
    split_counts = indexed_lines.groupBy("file", "part").agg(F.sum("odd").alias("odd"))
    prior_odd_count = F.sum("odd").over(
        Window.partitionBy("file").orderBy("part")
    ) - F.col("odd")
    split_window = Window.partitionBy("file", "part").orderBy("place")
    counted_lines = indexed_lines.join(
        split_counts.select("file", "part", prior_odd_count.alias("before")),
        ["file", "part"],
    ).withColumns(
        {
            "before": F.col("before") + F.sum("odd").over(split_window) - F.col("odd"),
            "is_header": (F.col("part") == 0)
            & (F.row_number().over(split_window) == 1),
        }
    )

    in_quotes = F.col("before") % 2 == 1
    has_even_quotes = F.col("odd") == 0
    text = F.col("value")
    is_well_formed = F.when(in_quotes, text.rlike(_MULTILINE_END_PATTERN)).otherwise(
        text.rlike(_MULTILINE_START_PATTERN)
    )
    error_message = (
        "a quote is unbalanced; if it is ordinary text, use the format multiline-csv"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("part", "place", "value")))
    merged_records = (
        counted_lines.filter(in_quotes | ~has_even_quotes)
        .filter(_fail_unless(has_even_quotes | is_well_formed, error_message))
        .groupBy("file", F.expr("before div 2"))
        .agg(
            F.array_join(sorted_lines["value"], "\n").alias("value"),
            F.bool_or("is_header").alias("is_header"),
            F.sum("odd").alias("odd"),
        )
        .filter(_fail_unless(F.col("odd") == 2, error_message))
    )
    columns = [
        "file",
        "is_header",
        F.regexp_replace("value", r"\r\z", "").alias("record"),
    ]
    return (
        counted_lines.filter(has_even_quotes & ~in_quotes)
        .select(columns)
        .union(merged_records.select(columns))
    )


def _parse_multiline_csv(lines: DataFrame, header: list[str]) -> DataFrame:
    record = F.col("record")
    is_header = F.col("is_header")
    header_names = _split_fields(F.regexp_replace(record, "^\ufeff", ""))
    is_data = F.when(
        is_header, ~_fail_unless(header_names == F.lit(header), "the header differs")
    )
    records = _merge_multiline_records(lines).filter(is_data.otherwise(record != ""))
    fields = records.select(_split_fields(record).alias("fields"))
    return fields.select(
        [F.get("fields", index).alias(name) for index, name in enumerate(header)]
    )


def read_feed_csv(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    null_words: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read CSV files that share one header as a raw feed of string columns.

    Fails on a missing path, a missing required column or a header mismatch. Large files are split
    across tasks even if quoted fields contain line breaks. This requires balanced quotes, so an
    unbalanced quote is an error. ``multiline`` tolerates it, at the cost of one task per file.
    """
    df = spark.read.csv(path, enforceSchema=False, multiLine=multiline, **_CSV_OPTIONS)
    require_columns(df, REQUIRED_HEADERS)
    lines = spark.read.text(path, lineSep="\n")
    text = F.col("value")
    spans_lines = text.contains('"') & (
        _has_odd_quotes() | text.rlike(_QUOTED_CR_PATTERN)
    )
    if not multiline and not lines.filter(spans_lines).isEmpty():
        df = _parse_multiline_csv(lines, df.columns)
    quoted_names = {name: "`" + name.replace("`", "``") + "`" for name in df.columns}
    fields = {
        name: _null_if_missing(F.col(quoted_names[name]), null_words)
        for name in df.columns
    }
    return df.withColumns(fields).withColumnsRenamed(
        dict(zip(REQUIRED_HEADERS, FEED_COLUMNS))
    )


def write_uploads(uploads: DataFrame, folder: str) -> None:
    """Write each ``csv_text``, byte for byte, to ``<file_id>.csv`` in a shared folder.

    Spark's text writer would add a line break and a subfolder for each file. Task retries are
    idempotent: they write the same bytes to the same paths.
    """
    target = Folder(uploads.sparkSession, folder)
    target.create()
    uri = target.uri().replace("s3a://", "s3://", 1)

    def write_files(batches):
        from pyarrow import fs

        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(*batch.columns):
                with file_system.open_output_stream(f"{root}/{file_id}.csv") as file:
                    file.write(content.as_py() or b"")
            yield batch.select(["file_id"])

    contents = uploads.select("file_id", F.col("csv_text").cast("binary"))
    contents.mapInArrow(write_files, "file_id BIGINT").write.format("noop").mode(
        "append"
    ).save()


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as one row of ``file_name``, ``file_id`` and ``csv_text``.

    The ID of ``17.csv`` is 17; names in any other format are hashed. Fails if the folder is
    missing. Each file must fit in a task's memory; use ``read_feed_csv`` for very large files.
    """
    file_name = F.col("_metadata.file_name")
    numeric_id = F.regexp_extract(file_name, r"^(-?\d+)\.\w+$", 1).try_cast("bigint")
    return spark.read.text(folder, wholetext=True).select(
        file_name.alias("file_name"),
        F.coalesce(numeric_id, F.xxhash64(file_name)).alias("file_id"),
        F.col("value").alias("csv_text"),
    )


def list_upload_names(uploads: DataFrame) -> DataFrame:
    """Return every input ``file_name``, including the empty files that ``read_uploads`` omits."""
    names = pa.array(
        [path.rpartition("/")[2] for path in uploads.inputFiles()], pa.string()
    )
    return uploads.sparkSession.createDataFrame(pa.table({"file_name": names}))


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"')
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    unquoted_fields = F.transform(raw_fields, unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def _with_header(uploads: DataFrame) -> DataFrame:
    """Add a ``header`` array parsed from each file's first line, empty if that line is empty."""
    first_line = F.substring_index(F.substring_index("csv_text", "\r\n", 1), "\n", 1)
    header_names = F.when(
        F.col("header") != "", _split_fields(F.col("header"))
    ).otherwise(F.array())
    line_without_bom = F.regexp_replace(first_line, "^\ufeff", "")
    return uploads.withColumn("header", line_without_bom).withColumn(
        "header", header_names
    )


def _first_missing_column() -> Column:
    missing = [
        F.when(~F.array_contains("header", name), name) for name in REQUIRED_HEADERS
    ]
    return F.coalesce(*missing).alias("first_missing")


def check_headers(uploads: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``column_count``, ``first_missing`` and ``extra_columns``."""
    extra_headers = F.filter("header", lambda name: ~name.isin(*REQUIRED_HEADERS))
    return _with_header(uploads).select(
        *uploads.drop("csv_text").columns,
        F.size("header").alias("column_count"),
        _first_missing_column(),
        F.size(extra_headers).alias("extra_columns"),
    )


def parse_uploads_with_header_check(
    uploads: DataFrame, extra_columns: Sequence[str] = ("note",)
) -> DataFrame:
    """Explode ``csv_text`` into records and add each file's ``first_missing`` column, in one pass.

    A file with no records or a missing required column yields one row with ``is_record`` false.
    """
    column_to_header = dict(
        zip((*FEED_COLUMNS, *extra_columns), (*REQUIRED_HEADERS, *extra_columns))
    )
    indexes = [
        F.array_position("header", name).cast("int") - 1
        for name in column_to_header.values()
    ]
    files = _with_header(uploads).select(
        *uploads.columns, _first_missing_column(), F.array(*indexes).alias("indexes")
    )
    parsable_text = F.when(F.col("first_missing").isNull(), F.col("csv_text"))
    raw_records = F.regexp_extract_all(parsable_text, F.lit(_DATA_RECORD_PATTERN), 0)
    records = files.withColumn(
        "fields", F.explode_outer(F.transform(raw_records, _split_fields))
    )
    values = [
        _null_if_missing(F.get("fields", F.col("indexes")[i])).alias(name)
        for i, name in enumerate(column_to_header)
    ]
    is_record = F.col("fields").isNotNull().alias("is_record")
    return records.select(
        *uploads.drop("csv_text").columns, "first_missing", is_record, *values
    )


def parse_uploads(
    uploads: DataFrame, extra_columns: Sequence[str] = ("note",)
) -> DataFrame:
    """Parse all uploads into one raw feed, skipping files that lack a required column.

    Missing trailing fields and absent extra columns are null; surplus fields are ignored.
    """
    records = parse_uploads_with_header_check(uploads, extra_columns).filter(
        "is_record"
    )
    return records.select("file_id", *FEED_COLUMNS, *extra_columns)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV with a header, overwriting the output of any previous run."""
    Folder(df.sparkSession, folder).require_replaceable()
    df.write.csv(folder, mode="overwrite", lineSep="\n", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output. Strings round-trip, except that empty strings become null."""
    return spark.read.csv(
        folder, schema=schema, multiLine=True, lineSep="\n", **_CSV_OPTIONS
    )
