"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Applied to every session the jobs run on, including caller-provided ones.
REQUIRED_SETTINGS = {
    # Parse payloads with duplicate JSON keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only to sessions that this library starts.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Disabling these two saves seconds of start-up time in every job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Active temporary overrides: (session, config key) -> (original value, reference count).
_setting_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_overrides_lock = Lock()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override settings. If contexts overlap across threads, the last to exit restores the original value."""
    with _overrides_lock:
        for key, value in settings.items():
            original_value, ref_count = _setting_overrides.get((spark, key)) or (
                spark.conf.get(key, None),
                0,
            )
            _setting_overrides[spark, key] = original_value, ref_count + 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                original_value, ref_count = _setting_overrides.pop((spark, key))
                if ref_count > 1:
                    _setting_overrides[spark, key] = original_value, ref_count - 1
                elif original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def build_session(
    app_name: str = "rooftally", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` override the library's defaults."""
    options = DEFAULT_SETTINGS | REQUIRED_SETTINGS | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
