"""Ready-to-run jobs. Each takes ``(spark, root)`` -- ``root`` being the folder
holding the tables as ``<name>.parquet`` -- plus keyword parameters, and returns
its result as a lazy ``DataFrame``."""
