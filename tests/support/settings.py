"""Temporarily override Spark session settings in tests."""

from contextlib import contextmanager

# Force small tables through the large-data code paths: many partitions and salted joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Sample tables use the defaults; edge-case tables use a non-UTC time zone and large-data settings.
SETTINGS_FOR_TABLES = {
    "sample_tables": {},
    "awkward_tables": {
        "spark.sql.session.timeZone": "America/St_Johns",
        **LARGE_DATA_SETTINGS,
    },
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
