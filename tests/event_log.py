"""Capture a Spark event log for a block of test code, to inspect its task metrics and query plans."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class CapturedEvents:
    """Spark listener events, populated when the `logged_work` block exits."""

    def __init__(self):
        self.events: list[dict] = []

    def task_total(self, group: str, metric: str) -> int:
        return sum(
            event["Task Metrics"][group][metric]
            for event in self.events
            if "Task Metrics" in event
        )

    def operators(self) -> list[str]:
        """Return the description of every operator in the initial physical plan of each executed query."""
        plan_nodes = [
            event["sparkPlanInfo"]
            for event in self.events
            if event["Event"].endswith("SQLExecutionStart")
        ]
        for node in plan_nodes:
            plan_nodes += node["children"]
        return [node["simpleString"] for node in plan_nodes]

    def scans(self, source: str) -> list[str]:
        return [
            operator
            for operator in self.operators()
            if re.match(rf"FileScan.*/{source}\.parquet", operator)
        ]


@contextmanager
def logged_work(spark: SparkSession, folder: Path) -> Iterator[CapturedEvents]:
    """Log the session's events to a new folder for the duration of the block."""
    folder.mkdir()
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    log_conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield (captured := CapturedEvents())
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    captured.events += map(json.loads, (folder / "events").read_text().splitlines())
