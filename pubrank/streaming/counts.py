"""Running counts kept in Spark's streaming state.

A count is a stateful grouping of a file stream in complete mode. Spark's checkpoint holds the totals and
which input they cover, so a restart neither loses nor repeats input and late rows are still counted. After
each micro-batch the totals are written as one table, which takes the place of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.tables import commit_table, file_system, is_complete


def run_counts(counts: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Run the streaming aggregation ``counts`` to the end of its current input; return the totals.

    They lie in ``folder``, one subfolder per micro-batch; of those that this run writes only the last one stays."""
    spark, written = counts.sparkSession, []

    def each(totals: DataFrame, batch: int) -> None:
        written.append(commit_table(spark, totals, f"{folder}/batch={batch}"))
        for path in written[:-1]:
            old, fs = file_system(spark, path)
            fs.delete(old, True)
        del written[:-1]

    (counts.writeStream.outputMode("complete").foreachBatch(each).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    root, fs = file_system(spark, folder)
    tables = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
    done = {int(t.getName()[6:]): t.toString() for t in tables if t.getName().startswith("batch=") and is_complete(spark, t.toString())}
    return spark.read.schema(counts.schema).parquet(done[max(done)]) if done else spark.createDataFrame([], counts.schema)
