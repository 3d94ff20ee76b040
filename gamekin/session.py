"""SparkSession helpers with defaults tuned for these jobs. The jobs also work with any other session."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints so that long-running streams do not fill the checkpoint directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates more classes than the default codegen cache holds, which causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("gamekin").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_session_config(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a cloned session with ``settings`` applied, so that they affect no other job or thread."""
    return rebind_to_session(df, clone_session(df.sparkSession, settings))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session with the configuration of ``spark``, overridden by ``settings``."""
    new_session = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - new_session.conf.getAll.items()),
        *settings.items(),
    ]:
        new_session.conf.set(key, value)
    return new_session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to another session in the same application. File splits still use the original session's config."""
    view_name = f"gamekin_{uuid.uuid4().hex}"
    df.toDF(*(f"c{i}" for i in range(len(df.columns)))).createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).toDF(*df.columns)
    finally:
        session.catalog.dropGlobalTempView(view_name)
