"""sensorlake: a Spark-native medallion pipeline for indoor-climate sensor feeds.

Raw JSON lines are landed in Bronze, validated, typed and deduplicated into a
date-partitioned Silver table, audited, and aggregated into hourly Gold metrics
that are published to a serving table.  Every step is a lazy DataFrame transform
built from Spark built-ins; only sinks run actions.
"""

__version__ = "0.1.0"
