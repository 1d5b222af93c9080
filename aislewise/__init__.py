"""Retail and supply-chain analytics on Apache Spark.

* ``functions``: column expressions that read dirty text, CSV lines and JSON messages.
* ``operators``: DataFrame building blocks that stay parallel when one key is very common.
* ``sources`` and ``sinks``: feeds, streams, lake zones and serving tables.
* ``plans``: batch jobs, reports and models, one package per subject.
* ``streaming``: jobs that keep a result current as data arrives.
"""

__version__ = "0.1.0"
