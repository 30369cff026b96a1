"""Spark session setup and helpers for running independent Spark jobs concurrently."""

import gc
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the customer count, so keep it off-heap and checkpoint changelogs.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single feature table generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM does not JIT-compile larger methods, so have Spark split the generated code instead.
    METHOD_LIMIT_SETTING: "8000",
    # With one session per application, executors need not fetch session classes during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TRIM_COMMAND = "systemTrimNativeHeap"

log = logging.getLogger(__name__)


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. ``master`` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("resow")
    builder.config(map=SESSION_OPTIONS | dict(options or {}))
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit generated methods to a size the JVM can JIT-compile.

    Otherwise, wide feature plans run interpreted in sessions not created by ``start_session``.
    """
    return changed_setting(
        spark, METHOD_LIMIT_SETTING, SESSION_OPTIONS[METHOD_LIMIT_SETTING]
    )


def release_finished_work(spark: SparkSession) -> None:
    """Free plans and broadcasts that are no longer referenced by any DataFrame.

    Spark cleans up a broadcast only after the driver JVM garbage-collects its handle, and its
    periodic GC runs only every 30 minutes. A full GC also lets the driver heap shrink.
    """
    gc.collect()
    spark._jvm.java.lang.System.gc()
    trim_native_heap(spark)


def trim_native_heap(spark: SparkSession) -> bool:
    """Ask the driver JVM to release freed native memory to the OS. Return False if it cannot.

    The C allocator retains memory freed by the JIT compiler and codecs, which still counts toward
    container memory limits. Only recent HotSpot JVMs support the trim command.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments = new_array(jvm.java.lang.Object, 4)
    arguments[0], arguments[1] = mbean_name, TRIM_COMMAND
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J cannot access the class of `mbean_server`, so look up the method on its public interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(mbean_server, arguments)
    except Py4JJavaError as error:
        log.debug("the JVM did not trim its native heap: %s", error)
        return False
    return True


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Concurrently run callables that submit Spark jobs, and return their results in input order.

    If one fails, the remaining Spark jobs are cancelled and its exception is re-raised.
    """
    sc = spark.sparkContext
    job_tag = f"resow-{uuid.uuid4().hex}"

    def run_with_tag(step: Callable[[], Any]) -> Any:
        sc.addJobTag(job_tag)
        return step()

    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), step)
            for step in steps
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            while not all(f.done() for f in futures):
                sc.cancelJobsWithTag(job_tag)
                wait(futures, timeout=1)
    return [f.result() for f in futures]


def map_concurrently(spark: SparkSession, step: Callable, *arguments: Iterable) -> list:
    """Apply ``step`` like ``map``, running all calls concurrently."""
    return run_concurrently(
        spark, *(partial(step, *args) for args in zip(*arguments, strict=True))
    )
