"""Damaged CSV exports into the raw tables that the catalog refresh reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv import read_records, split_by_header
from .tables import commit_table, table_path

# Columns each headed export must have. The other exports are records of any width.
HEADED = {
    "genre_rows": ("app_ref", "genre"),
    "category_rows": ("app_id", "category"),
    "tag_rows": ("app_id", "tag"),
    "description_rows": ("app_ref", "summary", "extensive", "about"),
    "promo_rows": ("app_id", "header_image", "background", "screenshots", "movies"),
    "insight_rows": ("app_id", "developer", "publisher", "owners_range", "price", "initial_price", "discount",
                     "concurrent_users_yesterday", "languages", "genres", "average_forever", "average_2weeks",
                     "median_forever", "median_2weeks"),
}
HEADLESS = ("app_records", "review_rows")


def load_exports(spark: SparkSession, folder: str, target: str, batch_no: int = 1, on_overlong: str = "warn") -> DataFrame:
    """Load ``folder``/<export>.csv of all eight exports into raw tables under ``target``, which the
    catalog refresh takes as its data folder; over-long records go to <export>_overlong there.
    Returns (source, cells) of every loaded record."""
    arrival = {"batch_no": F.lit(batch_no), "exported_at": F.localtimestamp()}
    loaded = []
    for name in HEADLESS:
        cells = read_records(spark, f"{folder}/{name}.csv").select("cells")
        table = cells.select(F.monotonically_increasing_id().alias("record_no"), "cells")
        held = commit_table(spark, table.withColumns(arrival) if name == "app_records" else table, table_path(target, name))
        loaded.append(spark.read.parquet(held).select(F.lit(name).alias("source"), "cells"))
    for name, columns in HEADED.items():
        path = f"{folder}/{name}.csv"
        records = read_records(spark, path).persist()
        rows, overlong, header = split_by_header(records, path, columns, on_overlong)
        commit_table(spark, overlong, f"{target}/{name}_overlong")
        table = rows.select("cells", *[F.get("cells", F.lit(header.index(c))).try_cast("bigint" if c == "app_id" else "string").alias(c)
                                       for c in columns])
        if name in ("category_rows", "description_rows"):
            table = table.withColumn("overflow", F.lit(None).cast("string"))
        held = commit_table(spark, table.withColumns(arrival) if name == "insight_rows" else table, table_path(target, name))
        records.unpersist()
        loaded.append(spark.read.parquet(held).select(F.lit(name).alias("source"), "cells"))
    out = loaded[0]
    for part in loaded[1:]:
        out = out.unionByName(part)
    return out
