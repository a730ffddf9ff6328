"""From delivered files to silver tables: the files to clean, and what became of each.

Deliveries are rows of a table with the files' bytes
(:mod:`sensorlake.sources.deliveries`). A file delivered again replaces its
earlier deliveries, unless it was missing the last time.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATEST = "latest"


def chosen_deliveries(files: DataFrame, choice: Collection[str] | str | None = None) -> DataFrame:
    """The last present delivery of each chosen file.

    ``choice`` is a collection of file names, :data:`LATEST` for the file with
    the newest modification time (ties: the last delivered), or None for all.
    Only ids and times are compared, so the files' bytes are not shuffled.
    """
    present = files.where(F.col("content").isNotNull()).select("file_id", "file_name", "delivered_at", "modified_at")
    if choice is not None and choice != LATEST:
        present = present.where(F.col("file_name").isin(list(choice)))
    last = present.groupBy("file_name").agg(F.max(F.struct("delivered_at", "file_id", "modified_at")).alias("last")).select("last.*")
    if choice == LATEST:
        last = last.agg(F.max(F.struct("modified_at", "delivered_at", "file_id")).alias("last")).select("last.*")
    return files.join(last.select("file_id"), "file_id", "left_semi")


def file_outcomes(files: DataFrame, chosen: DataFrame, lines: DataFrame) -> DataFrame:
    """``(file_id, file_name, status, n_rows)`` of every delivery.

    A delivery is missing without content, replaced if another delivery of its
    file was chosen or the file was not asked for, refused if it gave no rows,
    and loaded otherwise.
    """
    counts = lines.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    taken = chosen.select("file_id", F.lit(True).alias("taken"))
    rows = files.select("file_id", "file_name", F.col("content").isNull().alias("missing"))
    rows = rows.join(taken, "file_id", "left").join(counts, "file_id", "left")
    status = (F.when(F.col("missing"), "missing").when(F.col("taken").isNull(), "replaced")
              .when(F.col("n_rows").isNull(), "refused").otherwise("loaded"))
    return rows.select("file_id", "file_name", status.alias("status"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
