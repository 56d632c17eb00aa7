"""File formats in which raw tables are landed and exchanged.

Every reader takes a declared schema and fails on a malformed record instead
of inferring types or silently producing NULLs; paths may be any Hadoop URI.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from rewardscope.sources.schemas import FEE_BREAKDOWN, SOL_PRICES

# Header of the long-format fee export: series name, epoch milliseconds, SOL.
FEE_CSV = StructType(
    [StructField("Series", StringType()), StructField("Date", LongType()), StructField("Value", DoubleType())]
)


# JSON kinds that a column of each type takes, as Spark names them; null always fits.
_JSON_KINDS = {
    StringType(): "STRING",
    BooleanType(): "BOOLEAN",
    LongType(): "BIGINT",
    DoubleType(): r"BIGINT|DOUBLE|DECIMAL\(.*\)",
}


def only_value(text: str | Column) -> Column:
    """The JSON value that a text holds; text with none or several fails the job."""
    # In brackets, as the parser would pass over what follows the first value.
    bracketed = F.parse_json(F.concat(F.lit("["), text, F.lit("]")))
    values = F.variant_get(bracketed, "$", "array<variant>")
    return F.when(F.size(values) == 1, F.get(values, F.lit(0))).otherwise(F.raise_error(F.lit("expected one JSON value in each text")))


def typed_fields(document: Column, schema: StructType) -> list[Column]:
    """The columns of ``schema`` from a parsed JSON value.

    Each value must be an object that has all the fields, each of its type: a
    missing field, a number where text belongs or text where a number belongs
    fails the job.  Further fields are ignored.
    """

    def field(column: StructField) -> Column:
        value = F.variant_get(document, f"$.{column.name}", "variant")
        fits = F.schema_of_variant(value).rlike(f"^(VOID|{_JSON_KINDS[column.dataType]})$")
        wrong = F.raise_error(F.concat(F.lit(f"{column.name}: no {column.dataType.simpleString()} in "), F.to_json(document)))
        return F.when(fits, F.variant_get(document, f"$.{column.name}", column.dataType.simpleString())).otherwise(wrong).alias(column.name)

    return [field(c) for c in schema]


def read_json_array(spark: SparkSession, path: str, schema: StructType = SOL_PRICES) -> DataFrame:
    """Rows of files that each hold one JSON array of objects, such as a
    landed price list ``[{"date": "2026-01-01", "sol_price_usd": 1.0}, ...]``.
    Anything else fails the job; a file without a single byte counts as no file."""
    documents = spark.read.text(path, wholetext=True).select(only_value("value").alias("document"))
    listed = F.coalesce(F.variant_get("document", "$", "array<variant>"), F.raise_error(F.lit("a document holds null instead of an array")))
    return documents.select(F.explode(listed).alias("item")).select(*typed_fields(F.col("item"), schema))


def write_ndjson(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Land rows as newline-delimited JSON; NULL fields are written out so
    that every line carries every column.  An existing folder is kept (and
    the write fails) unless ``mode`` says otherwise."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def write_ndjson_by(df: DataFrame, path: str, column: str) -> None:
    """Land rows as newline-delimited JSON in a new folder, with one sub-folder
    per value of ``column``.  The column also stays in every line."""
    keyed = df.withColumn(f"{column}_folder", F.col(column))
    keyed.write.option("ignoreNullFields", False).partitionBy(f"{column}_folder").json(path)


def read_ndjson(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load newline-delimited JSON under a declared schema.  A line that isn't an
    object with these fields and types fails the job, an empty one included."""
    lines = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n")
    return lines.select(only_value("value").alias("document")).select(*typed_fields(F.col("document"), schema))


def read_fee_csv(spark: SparkSession, path: str) -> DataFrame:
    """The long-format fee export (``Series,Date,Value`` with a header) as the
    ``fee_breakdown`` table: ``series``, ``date`` (epoch milliseconds) and
    ``value`` (SOL)."""
    raw = spark.read.schema(FEE_CSV).option("header", True).option("mode", "FAILFAST").csv(path)
    return raw.select(
        *[F.col(src).alias(dst) for src, dst in zip(FEE_CSV.fieldNames(), FEE_BREAKDOWN.fieldNames())]
    )
