"""threadlens: Spark jobs that measure bot, troll and sentiment activity in forum threads.

The package is organised by layer:

* ``sources``   – reading the raw tables and CSV scrapes, writing stage outputs.
* ``functions`` – column expressions (flags, epochs, text, JSON, similarity, sentiment).
* ``operators`` – DataFrame-to-DataFrame building blocks (ranking, threads, history features...).
* ``plans``     – the named study jobs, each a function of ``(spark, base_dir)``.
* ``streaming`` – Structured Streaming jobs (request scoring, incremental ingest).
"""

__version__ = "0.1.0"
