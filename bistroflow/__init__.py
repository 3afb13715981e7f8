"""bistroflow: restaurant customer-campaign analytics on Apache Spark.

The library turns point-of-sale history and landed profile exports into
customer profiles, segments and priced offers, drafts messages from rule
templates or recorded model replies, delivers them through an outbox and
pluggable transports, and reports on delivery outcomes.  Every job is a
``DataFrame -> DataFrame`` transformation (batch) or a Structured Streaming
query over the same operators.

Sub-packages:

* ``functions``  column expressions (text rules, strict JSON typing, UTC time
  buckets, receipt wording)
* ``sources``    table readers and typed readers for JSON payloads
* ``operators``  the per-domain transformations
* ``plans``      end-to-end campaign dataflows that write tables
* ``streaming``  continuous versions of the ingestion and delivery jobs
* ``jobs``       one function per job taking ``(spark, data_dir)`` with the
  documented default parameters
"""

__version__ = "0.1.0"
