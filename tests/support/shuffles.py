"""Helpers for reading shuffle and output metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

_JOB_TAG = "shuffles-counted"


def rows_shuffled(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run ``action`` and return the total number of shuffle records written."""
    writes = [
        task["Shuffle Write Metrics"]
        for task in _collect_task_metrics(spark, action, log_dir)
    ]
    return sum(write["Shuffle Records Written"] for write in writes)


def bytes_shuffled(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run ``action`` and return the total number of shuffle bytes written."""
    writes = [
        task["Shuffle Write Metrics"]
        for task in _collect_task_metrics(spark, action, log_dir)
    ]
    return sum(write["Shuffle Bytes Written"] for write in writes)


def max_task_shuffle_read_rows(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run ``action`` and return the maximum number of shuffle records read by a single task."""
    reads = [
        task["Shuffle Read Metrics"]
        for task in _collect_task_metrics(spark, action, log_dir)
    ]
    return max(read["Total Records Read"] for read in reads)


def rows_written_per_task(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[int]:
    """Run ``action`` and return the number of records each task writes to files."""
    outputs = [
        task["Output Metrics"] for task in _collect_task_metrics(spark, action, log_dir)
    ]
    return [output["Records Written"] for output in outputs]


def _collect_task_metrics(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Run ``action`` and return its task metrics, excluding jobs from other threads.

    The event log is written to ``log_dir``, which must not already exist.
    """
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    sc.addJobTag(_JOB_TAG)
    try:
        action()
    finally:
        sc.removeJobTag(_JOB_TAG)
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events = [
        json.loads(line) for line in (log_dir / "events").read_bytes().splitlines()
    ]
    jobs = [event for event in events if event["Event"] == "SparkListenerJobStart"]
    tagged_jobs = [
        job for job in jobs if _JOB_TAG in job["Properties"].get("spark.job.tags", "")
    ]
    stage_ids = {stage_id for job in tagged_jobs for stage_id in job["Stage IDs"]}
    tasks = [
        event
        for event in events
        if "Task Metrics" in event and event["Stage ID"] in stage_ids
    ]
    return [task["Task Metrics"] for task in tasks]
