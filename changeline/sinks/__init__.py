"""Writers: Kafka, streaming Parquet, partition and table overwrites, JSON archives."""
