"""pagesmith: turn web pages and model replies into governed, queryable Spark tables.

The package is a set of plain DataFrame -> DataFrame and Column -> Column functions:

* ``sources``   read the raw inputs (manifest, fetches, staging area) and write archives and tables;
* ``functions`` column expressions for HTML, text matching, reply cleanup and personal-data patterns;
* ``operators`` field extraction, normalization, enrichment, usage analytics and guardrails;
* ``plans``     end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame;
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
