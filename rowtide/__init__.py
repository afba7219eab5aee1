"""PySpark jobs for change data capture (CDC) into partitioned tables."""
