"""advertflow: Spark jobs that clean scraped property adverts and analyse them.

``advertflow.jobs`` has one ``(spark, data_dir)`` function per job; the
DataFrame-level building blocks live in ``functions``, ``operators``,
``sources``, ``plans`` and ``streaming``.
"""

__version__ = "0.1.0"
