"""CSV reports as reviewers read them: in order, quoted text, plain decimals.

Records are formatted as text by column expressions, sorted across all parts
and written by every task in parallel.  Records end with a carriage return and
line feed, as the CSV standard asks, so a line feed inside a value stays there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attainment.sources.reports import NULL_TEXT

RECORD_END = "\r\n"


def plain_decimal(value: Column) -> Column:
    """A number rounded to 15 significant digits, without exponent or trailing zeros."""
    rounded = F.format_string("%.14e", value).cast("double")
    return F.when(value.isNotNull(), F.call_function("format_number", rounded, F.lit("0." + "#" * 330)))


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def record(df: DataFrame) -> Column:
    """All columns of a row as one CSV record."""
    text = {"string": _quoted, "double": plain_decimal}
    fields = [text.get(kind, lambda c: c.cast("string"))(F.col(name)) for name, kind in df.dtypes]
    return F.concat_ws(",", *[F.coalesce(field, F.lit(NULL_TEXT)) for field in fields])


def write_records(df: DataFrame, order: Sequence[Column], path: str) -> None:
    """Write a header and the rows of `df`, sorted by `order`."""
    keys = [f"_key{i}" for i in range(len(order))]
    body = df.select(F.lit(1).alias("_part"), *[o.alias(k) for o, k in zip(order, keys)], record(df).alias("record"))
    names = ",".join('"' + name.replace('"', '""') + '"' for name in df.columns)
    header = df.sparkSession.range(1).select(F.lit(0).alias("_part"), F.lit(names).alias("record"))
    rows = header.unionByName(body, allowMissingColumns=True).orderBy("_part", *keys, "record")
    rows.select("record").write.option("lineSep", RECORD_END).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a written report, numbered from 1 in file order.

    Records are ranked within their piece of a file; the pieces' counts, one
    small row each, give where each piece starts.
    """
    lines = spark.read.option("lineSep", RECORD_END).text(path).select(
        F.col("value").alias("record"), F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_line"),
    )
    piece = ("_file", "_start")
    ahead = Window.orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy(*piece).agg(F.count(F.lit(1)).alias("_n")).select(
        *piece, F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*piece).orderBy("_line"))
    return lines.withColumn("_within", within).join(starts, [*piece]).select(
        (F.col("_before") + F.col("_within")).alias("record_no"), "record")
