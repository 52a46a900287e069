"""Named jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet folder per archive table (``<name>.parquet``).
Jobs that store tables write them under the session's checkpoint directory.
"""
