"""Spark session configuration overrides for tests."""

# Disable automatic broadcast joins and AQE partition coalescing so small inputs get the same plans as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "Pacific/Chatham"}
