"""Writers: delimited text, partitioned Parquet, databases, key/value hash stores, archives."""
