"""chargewise: top-up notification analytics on Spark.

Parses JSON top-up notifications landed from a message topic, validates and
types them, and keeps running counts of orders, successes, failures and money
overall, per hour and per hour and province, in batch or as a stream.
"""

__version__ = "0.1.0"
