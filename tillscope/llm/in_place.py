"""Data locality helpers: keep large rows on the executor that computed them and move small rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def persist_to_disk(df: DataFrame) -> DataFrame:
    """Persist ``df`` to executor-local disk with fixed partitioning, so it is computed only once.

    As with shuffle files, lost partitions are recomputed, and storage is freed once no DataFrame
    references it. ``DataFrame.persist`` would require the caller to unpersist explicitly.
    """
    spark = df.sparkSession
    storage_level = spark._jvm.org.apache.spark.storage.StorageLevel.DISK_ONLY()
    persisted_rdd = df._jdf.javaRDD().persist(storage_level)
    return DataFrame(
        spark._jsparkSession.createDataFrame(persisted_rdd, df._jdf.schema()), spark
    )


def zip_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two DataFrames by row position. Per-partition row counts must match."""
    spark = left.sparkSession
    pairs = left._jdf.javaRDD().zip(right._jdf.javaRDD())
    encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
        left._jdf.encoder(), right._jdf.encoder()
    )
    zipped = spark._jsparkSession.createDataset(pairs.rdd(), encoder).toDF()
    return DataFrame(zipped, spark).select("_1.*", "_2.*")
