"""Helpers for the Spark session settings used to tune operators."""

import re

from pyspark.sql import DataFrame, SparkSession

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * _BYTE_UNITS[unit]


def with_setting(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return ``df`` bound to a clone of its session with one setting overridden."""
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(key, value)
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(dataset_cls.ofRows(cloned_session, df._jdf.logicalPlan()), spark)
