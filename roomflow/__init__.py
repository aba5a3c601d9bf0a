"""roomflow: Spark analytics for in-home room-movement sensing.

Sensor gateways publish one message per room entry.  roomflow parses and
validates those messages, counts each person's movements per event-time day
(batch and Structured Streaming), publishes the counts as topic notifications,
and derives stays, occupancy, alerts, data-quality and profiling reports.

Every operator is a plain function from DataFrame to DataFrame, so the same
code serves batch tables and streaming micro-batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
