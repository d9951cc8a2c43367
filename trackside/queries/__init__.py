"""Ready-to-run jobs over a data folder.

Every function takes ``(spark, data_dir)``, reads the feed's tables from
``data_dir`` (``<name>.parquet``) and returns a DataFrame. Jobs that write
tables create a fresh folder under the session's shared checkpoint folder.
"""
