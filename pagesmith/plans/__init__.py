"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the raw tables from
``data_dir`` and returns its result as a DataFrame; jobs that persist write below the
session's shared work folder (``spark.checkpoint.dir``)."""
