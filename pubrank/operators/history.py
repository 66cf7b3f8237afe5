"""Reports that follow one app through the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import presets
from ..functions.text import nullify, parse_app_id
from ..functions.values import split_range, to_number
from .cleaning import repair_wrapped_records


def price_owner_history(insights: DataFrame) -> DataFrame:
    """Periods in which an app's price and owner band stayed the same.

    Rows count by their export time, whatever batch brought them; of several at one time the
    highest batch counts, then the larger values. ``valid_to`` is NULL for the open period."""
    owners = split_range(nullify("owners_range", presets.INSIGHT_MARKERS))
    seen = insights.where("app_id is not null").select(
        "app_id", "exported_at", F.struct("batch_no", owners["max"].alias("owners_max"), owners["min"].alias("owners_min"),
                                          (to_number("price") / 100).alias("price")).alias("v"))
    seen = seen.groupBy("app_id", "exported_at").agg(F.max("v").alias("v")).withColumn("v", F.col("v").dropFields("batch_no"))
    line = Window.partitionBy("app_id").orderBy("exported_at")
    starts = seen.withColumn("_before", F.lag("v").over(line)).where(~F.col("v").eqNullSafe(F.col("_before")))
    return starts.select("app_id", F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(line).alias("valid_to"),
                         "v.price", "v.owners_min", "v.owners_max")


def source_coverage(raw: dict[str, DataFrame], combined: DataFrame) -> DataFrame:
    """Per app id, its raw rows in each export and its rows in the combined table."""
    ids = {}
    for name, df in raw.items():
        if "cells" in df.columns:
            ids[name] = repair_wrapped_records(df).select(parse_app_id(F.get("cells", F.lit(0))).alias("app_id"))
        else:
            ids[name] = df.select((F.col("app_id") if "app_id" in df.columns else parse_app_id("app_ref")).alias("app_id"))
    ids["combined_rows"] = combined.select("app_id")
    rows = None
    for name, df in ids.items():
        part = df.where("app_id is not null").withColumn("source", F.lit(name))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("app_id").agg(*[F.count_if(F.col("source") == name).alias(name) for name in ids])
