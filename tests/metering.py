"""Collect task input and shuffle metrics for a block of code from the Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def metered(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of rows ``read`` from files and rows ``shuffled``, populated when the block exits."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "metered", jvm.scala.Option.empty(), log_dir_uri, conf, sc.hadoopConfiguration()
    )
    totals = Counter()
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "metered").read_text().splitlines():
        if line.startswith('{"Event":"SparkListenerTaskEnd"') and (
            task_metrics := json.loads(line).get("Task Metrics")
        ):
            totals["read"] += task_metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
