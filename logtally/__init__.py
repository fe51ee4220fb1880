"""logtally: word counting and consumer-offset tracking for message logs on Spark.

The library reads a broker's message log (Kafka, or a Parquet copy of it with Kafka's column
names), turns record bodies into words exactly as Java's ``String.split(" ")`` does, counts
them per delivery batch, per partition, per record or as running totals, and keeps durable
totals and per-partition offsets in tables so that a restarted job neither loses nor repeats
a record.

Layout:

* ``sources``   -- table and stream readers with declared schemas.
* ``functions`` -- column expressions: UTF-8 repair, the tokenizer, key formats.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- named analyses over a folder of tables, one function per report.
* ``streaming`` -- Structured Streaming jobs with commit protocols.
"""

from logtally.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
