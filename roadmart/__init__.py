"""roadmart: a Spark-native warehouse for city traffic-safety data.

The package turns raw motor-vehicle collision and speed-reducer request
extracts into a dimensional warehouse (staging tables, calendar, street,
request-history and small dimensions, four fact tables) and reports on it.

Layers:

* ``sources``   - declared raw schemas, null-token handling, snapshot store.
* ``functions`` - column expressions (street cleaning, categories, dates).
* ``operators`` - generic DataFrame operators (deduplication, lookups,
  surrogate keys, type 2 / type 3 history, quality checks, statistics).
* ``plans``     - the traffic warehouse jobs and reports built from them.
* ``streaming`` - Structured Streaming versions of the staging and history loads.
"""

__version__ = "0.1.0"
