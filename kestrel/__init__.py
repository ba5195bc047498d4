"""kestrel: Spark-native analytics for game-site web logs, event streams and documents.

The package is a set of plain DataFrame functions:

* ``kestrel.sources``   readers and writers (files, catalog tables, JDBC, day-partitioned reports)
* ``kestrel.functions`` column expressions (log parsing, IPv4 numbers, device rules, tokenisers)
* ``kestrel.operators`` reusable relational operators (range join, top-n, keyed-table changes, BM25)
* ``kestrel.plans``     the named jobs, each a function of ``(spark, tables_dir)``
* ``kestrel.streaming`` Structured Streaming jobs over arriving files
"""

__version__ = "0.1.0"
