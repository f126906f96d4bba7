"""Read the flat claim CSV as delivered into the landed-extract layout.

The file has a header row of 40 names.  Two names carry hyphens
(``capital-gains``, ``capital-loss``) and the 40th is blank; every value is
read as text, so typing happens by name later (``stage_extract``), never by
position.  Each row gets its provenance: ``source_file`` (the file name),
``source_line`` (record number within the file, the header being line 1)
and ``received_at`` (the file's modification time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.operators.ordering import global_row_number
from lossbook.schema import EXTRACT_NAMES, JUNK_COLUMN
from lossbook.session import shared_dir

# Header names in the delivered file that differ from the column names.
HEADER_RENAMES = {"capital-gains": "capital_gains", "capital-loss": "capital_loss"}


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Hyphenated header names get underscores."""
    return df.withColumnsRenamed({k: v for k, v in HEADER_RENAMES.items() if k in df.columns})


def drop_junk_column(df: DataFrame) -> DataFrame:
    """Drop the blank 40th column (Spark names a blank header ``_c39``)."""
    return df.drop("_c39", JUNK_COLUMN)


def read_claims_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of one or more claim CSV files, values as text, with line provenance.

    Records are numbered in file order: splits are ordered by their byte
    offset and rows within a split by their position, then numbered per file
    with a distributed row number.  A value spanning several physical lines
    (a quoted newline) counts as one record.
    """
    # Standard CSV quoting: a quote inside a quoted value is written twice.
    raw = (spark.read.option("header", True).option("inferSchema", False).option("mode", "FAILFAST")
           .option("enforceSchema", False).option("quote", '"').option("escape", '"').csv(path)
           .select("*", F.col("_metadata.file_name").alias("source_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"))
           .withColumn("_pos", F.monotonically_increasing_id()))
    rows = drop_junk_column(normalize_column_names(raw))
    missing = [c for c in EXTRACT_NAMES if c not in rows.columns]
    if missing:
        raise ValueError(f"claim CSV lacks columns: {missing}")
    numbered = global_row_number(rows, [F.col("source_file"), F.col("_block"), F.col("_pos")], "_n")
    first = numbered.groupBy("source_file").agg(F.min("_n").alias("_first"))
    return (numbered.join(first, "source_file")
            .select("source_file", (F.col("_n") - F.col("_first") + 2).alias("source_line"), "received_at",
                    *EXTRACT_NAMES, F.lit(None).cast("string").alias(JUNK_COLUMN)))


#: Columns that a delivery may leave out, with the value that stands for it then.
OPTIONAL_COLUMNS = {"capital_gains": "0", "capital_loss": "0"}
#: Fields that a line may have.
MOST_FIELDS = 64


def read_delivered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of claim CSV files whose headers may differ, values as text, with line provenance.

    Each file's own header names its columns, in any order; all files are read in one scan. A column
    left out gets its value from OPTIONAL_COLUMNS, and lacking any other column is an error. Values keep their
    commas, quotes, spaces and line breaks, which is why one task reads a whole file. Files in folders named
    ``source_file=<name>`` go by that name, others by their own.
    """
    fields = [f"_f{i}" for i in range(MOST_FIELDS)]
    raw = (spark.read.schema(", ".join(f"{f} string" for f in fields)).option("multiLine", True).option("quote", '"').option("escape", '"').csv(path))
    name = F.col("source_file").cast("string") if "source_file" in raw.columns else F.col("_metadata.file_name")
    shared_dir(spark)
    rows = raw.select(name.alias("source_file"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
                      F.array(*fields).alias("_values"), F.monotonically_increasing_id().alias("_at")).checkpoint()
    headers = rows.groupBy("source_file").agg(F.min("_at").alias("_first"), F.min_by("_values", "_at").alias("_header"))
    renamed = F.transform("_header", lambda c: F.coalesce(*(F.when(c == old, F.lit(new)) for old, new in HEADER_RENAMES.items()), c))
    places = F.transform(F.array(*map(F.lit, EXTRACT_NAMES)), lambda c: F.array_position("_header", c).cast("int"))
    # Columns are looked for once per file; a line only takes its values from the places found.
    headers = headers.withColumn("_header", renamed).select("source_file", "_first", places.alias("_places"))
    columns = []
    for i, column in enumerate(EXTRACT_NAMES):
        lacking = F.lit(OPTIONAL_COLUMNS[column]) if column in OPTIONAL_COLUMNS else F.raise_error(F.concat(F.col("source_file"), F.lit(f" lacks column {column}"))).cast("string")
        columns.append(F.when(F.col("_places")[i] > 0, F.try_element_at("_values", F.col("_places")[i])).otherwise(lacking).alias(column))
    return (rows.join(headers, "source_file").where("_at > _first")
                .select("source_file", (F.col("_at") - F.col("_first") + 1).alias("source_line"), "received_at", *columns))
