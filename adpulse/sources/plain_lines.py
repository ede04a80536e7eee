"""Delimited text files written without quotes: a header, then one line per row.

Nothing is escaped in such a file, so a comma or a line feed inside a value
makes a line too long or splits it. Lines are therefore read as they are, and
those that do not have as many fields as their file's header are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import stored
from adpulse.sources.feeds import FeedSpec


def delivered_lines(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    """Every line of a feed's files but the headers: its delivery, ``line``, ``fields`` and its file's ``header``.

    Files lie in ``<folder>/<feed>/<date column>=<date>/received_at=<time>/``. A delivery may be
    several files, each with the header. Only a line feed ends a line. All files are one scan,
    stored once, so that the first line of a file is told by its place. A header naming a column that
    the feed does not have is an error.
    """
    columns = f"value string, {spec.date_col} date, received_at string"
    lines = stored(spark.read.schema(columns).option("lineSep", "\n").text(f"{folder.rstrip('/')}/{spec.table}").select(
        spec.date_col, F.col("received_at").cast("timestamp_ntz").alias("received_at"), F.col("value").alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit(","), F.lit(""))) + 1).alias("fields"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place")))
    first = lines.where("start = 0").groupBy("file").agg(F.min("place").alias("first_place"))
    headers = stored(lines.join(F.broadcast(first.select("first_place")), F.col("place") == F.col("first_place"))
                     .select("file", "first_place", F.col("line").alias("header")))
    unknown = headers.select(F.explode(F.split("header", ",")).alias("name")).where(
        ~F.col("name").isin(list(spec.text_cols))).first()
    if unknown:
        raise ValueError(f"{spec.table}: unexpected column {unknown[0]}")
    return lines.join(F.broadcast(headers), "file").where("place > first_place").select(  # one row per file
        spec.date_col, "received_at", "line", "fields", F.split("header", ",").alias("header"))


def fitting_rows(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Lines with as many fields as their header, as text columns matched by name; empty fields are null."""
    values = F.split("line", ",")
    return lines.where(F.col("fields") == F.size("header")).select(spec.date_col, "received_at", *[
        F.nullif(F.get(values, F.array_position("header", F.lit(c)).cast("int") - 1), F.lit("")).alias(c)
        for c in spec.text_cols])


def misfit_lines(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Lines with more or fewer fields than their header, whole, with the delivery they came from."""
    return lines.where(F.col("fields") != F.size("header")).select(
        F.lit(spec.table).alias("feed"), F.col(spec.date_col).alias("feed_date"), "received_at", "fields", "line")
