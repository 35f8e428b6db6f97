"""hirelens: job-posting cleaning and labour-market analytics on Apache Spark.

The package is organised by role:

* ``hirelens.sources``   – readers and writers (raw postings, stored tables,
  CSV export, job-board result pages, JSON reports).
* ``hirelens.functions`` – reusable Column expressions (text trimming, skill
  normalisation, rounding, dates, salaries).
* ``hirelens.operators`` – DataFrame -> DataFrame steps: deduplication, the
  cleaning steps, validation, features, the analyses and audits.
* ``hirelens.plans``     – composite batch jobs (clean, report, end-to-end run,
  incremental merge).
* ``hirelens.streaming`` – Structured Streaming versions of the cleaning jobs.
* ``hirelens.tasks``     – one ``(spark, base_dir) -> DataFrame`` entry point per
  job, reading the stored tables under ``base_dir``.
"""

__version__ = "0.1.0"
