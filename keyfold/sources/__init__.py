"""Reading logs and side tables: the raw log schema, Parquet and Kafka readers, the registry and reader positions."""
