"""Every value that an observation has had in a series of extracts, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burdenkit.operators.maintenance import NATURAL_KEY
from burdenkit.operators.star import FACT_VALUES

MEASURES = ["DataValue", "LowConfidenceLimit", "HighConfidenceLimit"]


def observation_versions(rows: DataFrame) -> DataFrame:
    """``rows`` of the extracts that started a version of their natural key, with version, valid_from and valid_to.

    ``rows`` are clean fact rows with source_time and source_path, which order the extracts. A version starts where an
    extract gives a key other measures than the one before it that has the key, repeats counted, and lasts until the next;
    the last one has no end. An extract without the key ends nothing. NULLs in a key are equal.
    """
    counted = rows.groupBy("source_time", "source_path", *FACT_VALUES).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    extracts = counted.groupBy("source_time", "source_path", *NATURAL_KEY).agg(
        F.array_sort(F.collect_list(F.struct(*MEASURES, "copies"))).alias("values"))
    in_order = Window.partitionBy(*NATURAL_KEY).orderBy("source_time", "source_path")
    starts = extracts.withColumn("before", F.lag("values").over(in_order)).where(~F.col("values").eqNullSafe(F.col("before")))
    versions = starts.select(*NATURAL_KEY, "values", F.row_number().over(in_order).alias("version"), F.col("source_time").alias("valid_from"),
                             F.lead("source_time").over(in_order).alias("valid_to"))
    each = versions.select("version", "valid_from", "valid_to", *NATURAL_KEY, F.inline("values"))
    return each.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("version", "valid_from", "valid_to", *FACT_VALUES)
