"""aularisk: a Spark-native student-retention warehouse.

The package turns raw student-record extracts from one or more source
databases into a conformed star schema (dimensions and facts), student-year
marts, sequence-model feature tables, data-quality audits and filterable
reports.  Every transformation is a lazy DataFrame plan that Spark optimises
and runs; nothing passes whole through the driver.

Layout:
    sources/     reading extracts, multi-source loads, cursors, the warehouse
    functions/   column expressions (grade parsing, calendar, rounding, hashing)
    operators/   reusable DataFrame operators (flags, filters, windows, ...)
    plans/       the silver, gold, report, audit and model builders
    streaming/   continuous ingestion of arriving history files
    jobs.py      one function per published query, taking (spark, raw_dir)
"""

__version__ = "0.1.0"
