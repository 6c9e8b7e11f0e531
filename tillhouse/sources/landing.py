"""Read raw CSV and JSON files from the landing zone and parse their records.

Each landing file is one row of ``object_key``, ``ingestion_time`` and ``body``, keyed by
``SOURCE/year=Y/month=M/day=D/NAME``. Files are parsed in the scan stage, without a shuffle, and
a malformed file or line never affects another. Streaming DataFrames are supported throughout.
"""

import gzip
import re
import zlib
from collections.abc import Callable, Sequence
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructField, StructType

from tillhouse import storage
from tillhouse.functions import csv_text, json_text
from tillhouse.functions.columns import evaluate_once
from tillhouse.functions.dates import strict_date
from tillhouse.schemas import LANDING_DAY_COLUMNS
from tillhouse.sources.files import strip_scheme_and_host, source_path
from tillhouse.sources.tables import MAX_FILES_PER_BATCH, create_literal_df

CSV = ".csv"
JSON = ".json"
FOLDER_MARKER = "_$folder$"
BAD_CSV_LINE = "bad_csv_line"
BAD_JSON = "bad_json"

_STORED_FILE = "path string, modificationTime timestamp, length long, content binary"
_DATED_KEY = r"^[^/]+/year=0*\d{1,9}/month=0*\d{1,9}/day=0*\d{1,9}/[^/]+\z"
_DAY_FOLDER = re.compile(r"([^/]+)/year=(\d+)/month=(\d+)/day=(\d+)", re.ASCII)
_PART_FILE = r"/part-\d+-[^/]+\z"


def read_landing_folder(
    spark: SparkSession,
    root: str,
    streaming: bool = False,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Read the landing files under ``root``, one row per file, in batch or ``streaming`` mode.

    ``folders`` restricts the listing to the given subdirectories. Gzip files are decompressed and
    keyed without the ``.gz`` suffix; corrupt ones have a null body. JSON Lines part files written by
    Spark are converted to arrays to match all other JSON input. Spark skips names that start with
    ``_`` or ``.`` and, when streaming, zero-byte files. Files are opened only if the query needs
    ``body``.
    """
    reader = spark.read
    if streaming:
        reader = spark.readStream.schema(_STORED_FILE).option(
            "maxFilesPerTrigger", MAX_FILES_PER_BATCH
        )
    input_paths = root
    if folders is not None:
        input_paths = [storage.escape_glob(f"{root}/{folder}") for folder in folders]
    files = reader.load(input_paths, "binaryFile", recursiveFileLookup=True)
    files = files.select(source_path().alias("path"), "modificationTime", "content")
    if not streaming:
        files = files.union(_list_empty_files(files))
    path = F.col("path")
    root_path = strip_scheme_and_host(storage.qualify_path(spark, root))
    object_key = F.regexp_replace(
        F.substr(path, F.lit(len(root_path) + 2)), r"\.gz\z", ""
    )
    landing_df = files.select(
        object_key.alias("object_key"),
        F.col("modificationTime").alias("ingestion_time"),
        _try_decompress(F.col("content"), is_gzip=path.endswith(".gz"))
        .cast("string")
        .alias("body"),
    )

    body = F.col("body")
    json_array = F.concat(F.lit("["), F.regexp_replace(body, r"\n\{", ",{"), F.lit("]"))
    is_json_lines = _is_part_file() & has_suffix(JSON) & body.startswith("{")
    return landing_df.withColumn(
        "body", F.when(is_json_lines, json_array).otherwise(body)
    )


def list_landing_partitions(
    spark: SparkSession, root: str
) -> dict[str, tuple[str, int, int, int]]:
    """Map each date partition under ``root`` to (source, year, month, day) without listing files."""
    partition_paths = storage.find(
        spark, root, "[^_.]*/year=*/month=*/day=*", folders_only=True
    )
    matches = filter(None, map(_DAY_FOLDER.fullmatch, partition_paths))
    return {match[0]: (match[1], *map(int, match.groups()[1:])) for match in matches}


def is_source_file(source: str, suffix: str) -> Column:
    """Return a predicate matching a source's date-partitioned files that end with ``suffix``."""
    object_key = F.col("object_key")
    return (
        object_key.startswith(f"{source}/")
        & has_suffix(suffix)
        & object_key.rlike(_DATED_KEY)
    )


def split_csv_body() -> Column:
    """Split a CSV file's body into an array of its header and records.

    External files are split on every line break, so an unbalanced quote cannot corrupt other
    records. Part files written by Spark are well formed and may contain quoted line breaks.
    """
    physical_lines = F.split("body", csv_text.LINE_END_PATTERN)
    return F.when(_is_part_file(), csv_text.split_csv_lines(F.col("body"))).otherwise(
        physical_lines
    )


def has_suffix(suffix: str) -> Column:
    """Return a predicate matching object keys that end with ``suffix`` (case-sensitive)."""
    return F.col("object_key").endswith(suffix)


def extract_source_name() -> Column:
    """Return the first path segment of the object key, or the whole key if it has no slash."""
    return F.substring_index("object_key", "/", 1)


def filter_dated_files(files: DataFrame, source: str | None = None) -> DataFrame:
    """Filter to files in date partitions, adding ``source``, ``year``, ``month`` and ``day``.

    ``month=03`` and ``month=3`` are treated as the same partition.
    """
    object_key = F.col("object_key")
    if source is not None:
        files = files.where(object_key.startswith(f"{source}/"))
    partition_columns = {
        name: F.regexp_extract(object_key, rf"/{name}=(\d+)/", 1).try_cast("int")
        for name in LANDING_DAY_COLUMNS
    }
    return files.where(object_key.rlike(_DATED_KEY)).withColumns(
        {"source": extract_source_name(), **partition_columns}
    )


def csv_lines(files: DataFrame) -> DataFrame:
    """Return one row per valid CSV line, replacing ``body`` with ``header`` and ``cells``.

    A data line is valid if it is non-empty, is well formed and has as many cells as the header.
    """
    return (
        _validate_csv_lines(_extract_csv_headers(files))
        .where("fault IS NULL")
        .drop("fault")
    )


def explode_json_objects(files: DataFrame) -> DataFrame:
    """Explode each JSON file that contains a single array of objects into one row per object.

    ``body`` is replaced with ``fields``, a map of top-level field names to values.
    """
    objects = F.explode(json_text.parse_object_array(F.col("body")))
    return files.where(has_suffix(JSON)).withColumn("fields", objects).drop("body")


def csv_records(files: DataFrame, source: str, schema: StructType) -> DataFrame:
    """Return a source's valid CSV records with their object key and landing date columns.

    Fields match by exact header name, and those not in the schema are dropped. Missing, empty
    and mistyped values are null.
    """
    return (
        parse_csv_with_errors(files, source, schema)
        .where("fault IS NULL")
        .drop("fault")
    )


def parse_csv_with_errors(
    files: DataFrame, source: str, schema: StructType
) -> DataFrame:
    """Like ``csv_records``, but include a row per malformed line with the error in ``fault``."""
    positions = [
        F.array_position("header", name).cast("int") - 1 for name in schema.names
    ]
    with_positions_df = _extract_csv_headers(
        filter_dated_files(files, source)
    ).withColumn("at", F.array(*positions))
    fields = [
        _cast_field(field, F.get("cells", F.get("at", index)), csv_text.typed_value)
        for index, field in enumerate(schema)
    ]
    return _validate_csv_lines(with_positions_df).select(
        *fields, "object_key", *LANDING_DAY_COLUMNS, "fault"
    )


def json_records(files: DataFrame, source: str, schema: StructType) -> DataFrame:
    """Return records from a source's valid JSON files with their object key and landing date columns.

    Fields match by exact name, and those not in the schema are dropped. Missing and mistyped
    values are null.
    """
    return (
        parse_json_with_errors(files, source, schema)
        .where("fault IS NULL")
        .drop("fault")
    )


def parse_json_with_errors(
    files: DataFrame, source: str, schema: StructType
) -> DataFrame:
    """Like ``json_records``, but include a row per malformed file with the error in ``fault``."""
    objects = json_text.parse_object_array(
        F.col("body"), json_text.to_lenient_schema(schema)
    )
    parse_error = F.when(
        F.col("objects").isNull(),
        _build_error_struct(F.lit(0), BAD_JSON, F.col("body")),
    )
    # Use positional aliases, since names that differ only in case are ambiguous to Spark.
    aliases = [f"value_{position}" for position in range(len(schema))]
    fields = [
        _cast_field(field, F.col(alias), json_text.typed_value)
        for field, alias in zip(schema, aliases)
    ]
    return (
        filter_dated_files(files, source)
        .where(has_suffix(JSON))
        .withColumn("objects", evaluate_once(objects))
        .where("objects IS NULL OR size(objects) > 0")
        .select(
            "objects", "object_key", *LANDING_DAY_COLUMNS, parse_error.alias("fault")
        )
        .select(
            F.inline_outer("objects").alias(*aliases),
            "object_key",
            *LANDING_DAY_COLUMNS,
            "fault",
        )
        .select(*fields, "object_key", *LANDING_DAY_COLUMNS, "fault")
    )


def _try_decompress(content: Column, is_gzip: Column) -> Column:
    """Decompress gzip content, or return null if corrupt; Spark would fail or silently skip it."""

    def decompress(compressed: bytes) -> bytes | None:
        try:
            return gzip.decompress(compressed)
        except (OSError, EOFError, zlib.error):
            return None

    @F.pandas_udf(BinaryType())
    def decompress_udf(files: pd.Series) -> pd.Series:
        return files.map(decompress, na_action="ignore")

    return F.when(is_gzip, decompress_udf(F.when(is_gzip, content))).otherwise(content)


def _extract_csv_headers(files: DataFrame) -> DataFrame:
    header = evaluate_once(csv_text.parse_header(F.col("body")))
    return files.where(has_suffix(CSV)).withColumn("header", header)


def _validate_csv_lines(files: DataFrame) -> DataFrame:
    line = F.col("line")
    is_valid = csv_text.matches_header(F.col("cells"), F.col("header"))
    return (
        files.select("*", F.posexplode(split_csv_body()).alias("offset", "line"))
        .where((F.col("offset") > 0) & (line != ""))
        .withColumn("cells", evaluate_once(csv_text.split_cells(line)))
        .withColumn(
            "fault",
            F.when(
                ~is_valid, _build_error_struct(F.col("offset") + 1, BAD_CSV_LINE, line)
            ),
        )
        .drop("body", "offset", "line")
    )


def _build_error_struct(line_no: Column, reason: str, text: Column) -> Column:
    return F.struct(
        line_no.alias("line_no"), F.lit(reason).alias("reason"), text.alias("raw_text")
    )


def _is_part_file() -> Column:
    return F.col("object_key").rlike(_PART_FILE)


def _list_empty_files(files: DataFrame) -> DataFrame:
    """Return rows for zero-byte files, which Spark lists but does not scan."""
    spark = files.sparkSession
    locations = map(unquote, files.inputFiles())
    listed_files = [
        (strip_scheme_and_host(location), location) for location in locations
    ]
    unscanned_df = create_literal_df(
        spark, listed_files, "path string, location string"
    ).join(files.select("path"), "path", "left_anti")
    empty_file_rows = storage.parallel_map(
        lambda row: (row.path, storage.get_modification_time(spark, row.location), b""),
        unscanned_df.collect(),
    )
    return create_literal_df(spark, empty_file_rows, files.schema)


def _cast_field(
    field: StructField, value: Column, convert: Callable[[Column, str], Column]
) -> Column:
    if isinstance(field.dataType, DateType):
        return strict_date(convert(value, "string")).alias(field.name)
    return convert(value, field.dataType.simpleString()).alias(field.name)
