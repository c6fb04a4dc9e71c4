"""SparkSession builders with settings tuned for these jobs.

Results do not depend on these settings, so the library also works with an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use smaller batches because each row of a landing table holds an entire file.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Lets every job and stream reuse the code that Spark has generated for the parsers.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-Xms2g -XX:MetaspaceSize=512m -XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.sql.ui.explainMode": "simple",
    # Skip .crc sidecar files, as Parquet pages have their own checksums.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master specified by `spark-submit`."""
    return (
        SparkSession.builder.appName("feedloom")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    parallelism_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SETTINGS, **parallelism_conf, **(overrides or {})})
