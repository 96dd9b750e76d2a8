"""SparkSession setup for the command-line jobs."""

from pyspark.sql import SparkSession

from tickloom.settings import TIMESTAMP_STATS_CONF

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Prevent checkpoints from accumulating indefinitely in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression would slow down each micro-batch's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RECOMMENDED_CONF = {
    **TIMESTAMP_STATS_CONF,
    # A duplicate JSON key should not invalidate a whole frame of messages; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # State grows with the number of symbols, so store it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "tickloom") -> SparkSession:
    """Get or create a session and apply any recommended settings not already set by `spark-submit`.

    The library also works in any other session, regardless of its time zone.
    """
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name).config(map=STARTUP_CONF).getOrCreate()
    )
    submitted_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark
