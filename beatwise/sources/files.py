"""File scans and writes: CSV, text and Parquet.

CSV is read with a header, and quotes inside quoted values are doubled. With a declared schema, columns are matched by position under the
declared names and no inference pass runs; malformed fields become NULL (PERMISSIVE mode).
Without one, types are inferred, which costs an extra pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUPPORTED_FORMATS = ("csv", "parquet")

# Text that marks NULL in CSV files this library writes; source files usually leave the field
# empty instead, which is the readers' default.
CSV_NULL = "\\N"


def scan_csv(spark: SparkSession, path, schema: T.StructType | None = None,
             null_value: str = "", check_header: bool = False) -> DataFrame:
    """CSV file(s) with a header line; ``path`` may be one path or a list of paths.

    Blanks around values are kept. ``null_value`` is the field text read as NULL. With a schema,
    columns are taken by position; ``check_header`` instead requires each file's header to
    name the declared columns.
    """
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("nullValue", null_value).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", not check_header)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_csv_many(spark: SparkSession, paths: list[str], schema: T.StructType | None = None,
                  null_value: str = "") -> DataFrame:
    """Several CSV files as one table (a UNION ALL), columns matched by position."""
    df = scan_csv(spark, list(paths), schema, null_value)
    return trim_column_names(df)


def _one_line_records(spark: SparkSession, paths: list[str]) -> bool:
    """True when every line of the CSV files is a record of its own: each quote belongs to a value that
    starts and ends on its line, and lines end in a line feed alone. Blank lines are left to the full reader."""
    value = F.col("value")
    unquoted = F.regexp_replace(value, r'(?<=^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)', "")
    other = value.contains("\r") | (value.contains('"') & unquoted.contains('"')) | value.rlike(r"\A[\x00-\x20]+\z")
    return not spark.read.option("lineSep", "\n").text(list(paths)).agg(F.max(other)).first()[0]


def scan_csv_by_header(spark: SparkSession, paths: list[str], schema: T.StructType, names: dict[str, str] | None = None,
                       null_value: str = "") -> DataFrame:
    """Several CSV files as one table, with columns found by the header of the first.

    ``names`` maps header names to declared ones; other names stand for themselves, and blanks around
    a name don't matter. Columns that ``schema`` doesn't declare are dropped. A declared column that is
    missing or named twice is an error. Later files follow the first by position. Records may span lines
    and quotes inside values are doubled. Values that don't convert to the declared type give NULL.
    Large files are read in pieces. Only when a record of any file spans lines, or lines end in a
    carriage return, each file is read by one task.
    """
    def reader():
        return (spark.read.option("header", True).option("mode", "PERMISSIVE").option("multiLine", True)
                .option("quote", '"').option("escape", '"').option("nullValue", null_value)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))

    first = reader().option("header", False).csv(paths[0]).first()
    header = [str(name or "").strip().lstrip("\ufeff") for name in first or ()]
    found = [(names or {}).get(name, name) for name in header]
    for problem, wrong in (("missing", [f.name for f in schema.fields if f.name not in found]),
                           ("named twice", [f.name for f in schema.fields if found.count(f.name) > 1])):
        if wrong:
            raise ValueError(f"columns {problem} in {paths[0]}: {', '.join(wrong)}")
    by_position = T.StructType([T.StructField(f"_{k}", T.StringType(), True) for k in range(len(header))])
    rows = reader().schema(by_position)
    if _one_line_records(spark, paths):
        rows = rows.option("multiLine", False).option("lineSep", "\n").option("columnPruning", False)
    rows = rows.csv(list(paths))
    return rows.select(*[rows[f"_{found.index(f.name)}"].try_cast(f.dataType).alias(f.name) for f in schema.fields])


def trim_column_names(df: DataFrame) -> DataFrame:
    """Remove surrounding blanks from column names (headers such as ``AREA `` )."""
    renames = {c: c.strip() for c in df.columns if c != c.strip()}
    return df.withColumnsRenamed(renames) if renames else df


def scan_text(spark: SparkSession, path) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def scan_parquet(spark: SparkSession, path) -> DataFrame:
    return spark.read.parquet(path)


def scan_parquet_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """All Parquet files matching a wildcard such as ``/data/incidents/part-*.parquet``."""
    return spark.read.parquet(pattern)


def load_table(spark: SparkSession, path: str, fmt: str,
               schema: T.StructType | None = None, null_value: str = "") -> DataFrame:
    """One logical table stored as CSV (with header) or Parquet; other formats are rejected
    before anything is read."""
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {SUPPORTED_FORMATS}")
    if fmt == "csv":
        return scan_csv(spark, path, schema, null_value)
    df = spark.read.parquet(path)
    if schema is not None:
        df = conform_schema(df, schema)
    return df


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name with the declared types (failed casts give NULL)."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Write Parquet; the default mode fails when the destination already exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
