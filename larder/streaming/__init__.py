"""File-stream jobs: checkpointed, restartable, exactly-once into Parquet."""
