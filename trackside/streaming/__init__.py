"""Structured Streaming jobs over a message topic.

Each job reads the topic with ``readStream`` (Kafka, or a folder / glob of
Parquet files in the envelope layout), and handles every micro-batch in
``foreachBatch`` with the same DataFrame operators as the batch jobs. Progress
is checkpointed; every batch writes under its batch id, so a batch replayed
after a restart overwrites its own output instead of adding to it, and merges
are newer-wins, so replaying one changes nothing.
"""
