"""Rail fare analytics on Spark.

Captured booking-site result pages, browser-rendered journey cards and legacy CSV
fare logs are turned into one typed fare table; pricing analyses then run on that
table. Every operator only builds a Spark logical plan: nothing is collected to the
driver, and all heavy work runs as DataFrame jobs that scale with the input.

Packages:

- ``railprice.sources``   reading the capture tables, validating CSV fare logs,
                          writing fare logs and tables.
- ``railprice.functions`` column expressions shared by the jobs (clocks, prices,
                          durations, white space) and the per-page HTML helper.
- ``railprice.operators`` page and card extraction, site pipelines, fare helpers.
- ``railprice.plans``     the analyses over the fare table.
- ``railprice.streaming`` incremental loads and monitors built on Structured
                          Streaming.
- ``railprice.jobs``      one entry per job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
