"""courtside: athlete training-data analytics on Spark.

Landed vendor responses (session trackers, barbell sensors, profile services,
sleep wearables) become append-only raw tables; read models scope them to the
approved roster, resolve athletes across sources, compute workload metrics and
build a wide per-session table. Every job is a DataFrame function.
"""

__version__ = "0.1.0"
