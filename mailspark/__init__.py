"""mailspark: mail-operations analytics on Spark.

Mail-server logs become a typed event table and traffic, delivery, reject,
connection and TLS reports, in batch and as streams; a fleet of mailbox
stores is queried as one set of keyed tables for folder sizes, permissions,
retention, backup manifests and spam-training sets; account directories and
migration lists are reconciled.  Every job is a DataFrame / Spark SQL /
Structured Streaming plan.
"""

__version__ = "0.1.0"
