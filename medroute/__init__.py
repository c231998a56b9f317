"""medroute: validate, route and filter JSON health messages with Spark.

The library turns raw dumps or live reads of message-broker topics into
DataFrames and applies two flows to them:

* routing: each message of the six routed feeds goes to one destination
  topic derived from its facility code, or to a dead-letter topic with an
  error envelope;
* prime: dispensations that are at most a day old and name a medication are
  copied, unchanged, to a fixed prime topic; the rest are dropped.

Everything is written as DataFrame expressions, so the same code runs on
batch tables and on Structured Streaming.  ``medroute.plans`` holds the
ready-made jobs that read a folder of tables; ``medroute.operators`` holds
the DataFrame -> DataFrame building blocks they are made of.
"""

from medroute.settings import FlowSettings

__all__ = ["FlowSettings"]
