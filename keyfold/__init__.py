"""keyfold: keyed event logs on Spark.

Batch and Structured Streaming jobs over Kafka-style keyed logs: decode framed
Protobuf payloads, route records by key prefix into named topics, fold updates
into latest-value tables, derive further tables and publish their changes, and
report on log health (copies, offset gaps, skew, lag).

Everything is expressed with DataFrame operations so that Catalyst plans it;
only the Protobuf body codec runs as an Arrow-batched Python function.
"""

from keyfold.session import build_session, workspace

__all__ = ["build_session", "workspace"]
