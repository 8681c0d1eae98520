"""Readers for the lake's raw and trusted files.

Schemas are passed explicitly wherever the layout is known, so no job pays
for an inference pass over the data and types never drift between runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


# what the CSV reader puts for a quoted empty cell, before it becomes an empty string
EMPTY = "\x00empty\x00"


def all_strings(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",") -> DataFrame:
    """Comma CSV with a header and quoted fields; types inferred unless given."""
    r = spark.read.option("header", True).option("sep", sep).option("escape", '"')
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    return r.csv(path)


def scan_csv_padded(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV with space-padded numbers: leading and trailing blanks are ignored."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )


def scan_csv_encoded(spark: SparkSession, path: str, schema: StructType, sep: str = ";", encoding: str = "ISO-8859-1") -> DataFrame:
    """Semicolon CSV in a legacy single-byte encoding."""
    return spark.read.schema(schema).option("header", True).option("sep", sep).option("encoding", encoding).csv(path)


def scan_csv_recursive(
    spark: SparkSession, root: str, columns: Sequence[str], sep: str = "|", encoding: str = "UTF-8", **options: str
) -> DataFrame:
    """Every CSV file below ``root`` at any depth, all columns as strings.

    Spaces, line breaks within a cell and the difference between an empty and
    a missing text are kept and no value is re-typed, so the trusted copy
    holds exactly the landed text.
    """
    rows = (
        spark.read.schema(all_strings(columns))
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .option("multiLine", True)
        .option("emptyValue", EMPTY)
        .option("encoding", encoding)
        .options(**options)
        .csv(root)
    )
    return rows.select(*(F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) for c in columns))


def scan_text(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """One row per line, or one row per file with ``whole``."""
    return spark.read.text(path, wholetext=whole)


def scan_json_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One pretty-printed JSON object (or array) per file."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def scan_json_arrays(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Files below ``root`` that each hold a JSON array; one row per element.

    Spark's JSON reader accepts a top-level array and yields its elements.
    Records that cannot be parsed keep their text in ``_corrupt_record``
    instead of being dropped.
    """
    with_corrupt = StructType(schema.fields + [StructField("_corrupt_record", StringType())])
    return (
        spark.read.schema(with_corrupt)
        .option("recursiveFileLookup", True)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(root)
    )


def empty_files(spark: SparkSession, root: str, glob: str = "*") -> list[str]:
    """Paths of the files below ``root`` without any content, which Spark's readers pass over.

    They come from the listing of each folder, which asks for nothing but names
    and sizes. As in those readers, names that begin with a dot or an underscore
    are hidden.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    top = hadoop.Path(root)
    system = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base, wanted = system.makeQualified(top).toString().rstrip("/") + "/", hadoop.GlobFilter(glob)
    folders, found = [top], []
    while folders:
        for file in system.listStatus(folders.pop()):
            is_folder = file.isDirectory()
            if not is_folder and file.getLen():
                continue
            path = file.getPath()
            if path.getName().startswith((".", "_")):
                continue
            if is_folder:
                folders.append(path)
            elif wanted.accept(path):
                found.append(path.toString().removeprefix(base))
    return found


def scan_files(spark: SparkSession, root: str, glob: str = "*", keep_empty: bool = False) -> DataFrame:
    """Whole files below ``root`` as (file_path relative to ``root``, body).

    Each file is one row, so a malformed file can be reported by path
    instead of disappearing inside a line-oriented reader. With
    ``keep_empty``, files without content are rows with an empty body.
    """
    base = root.rstrip("/") + "/"
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("_abs"), F.col("value").alias("body"))
    )
    files = files.select(relative_path(F.col("_abs"), base).alias("file_path"), "body")
    empty = empty_files(spark, root, glob) if keep_empty else []
    return files.union(spark.createDataFrame([(path, "") for path in empty], files.schema)) if empty else files


def relative_path(abs_path: Column, base: str) -> Column:
    """Strip the scheme and ``base`` from an absolute file URI."""
    plain = F.regexp_replace(abs_path, r"^file:(//)?", "")
    base_plain = base.removeprefix("file:").removeprefix("//")
    return F.when(F.startswith(plain, F.lit(base_plain)), F.substring(plain, len(base_plain) + 1, 1 << 30)).otherwise(plain)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def add_file_lineage(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Year, month and day text of the yyyy/MM/dd folders that hold each file."""
    pattern = r"(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]*$"
    p = F.col(path_col)
    return df.withColumns(
        {
            "ano": F.nullif(F.regexp_extract(p, pattern, 1), F.lit("")),
            "mes": F.nullif(F.regexp_extract(p, pattern, 2), F.lit("")),
            "dia": F.nullif(F.regexp_extract(p, pattern, 3), F.lit("")),
        }
    )
