"""Delivery-event analytics on Apache Spark.

Raw delivery events are landed (bronze), validated and enriched (silver) and
rolled up into event-time window tables (gold); dashboard, audit and model
jobs read those layers.  Every transformation is a plain
``DataFrame -> DataFrame`` function, so the same code runs in batch and in
Structured Streaming.
"""

__version__ = "0.1.0"
