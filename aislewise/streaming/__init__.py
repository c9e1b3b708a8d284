"""Running results kept current from tables read as streams of files.

Each job reads its source folder with Structured Streaming, keeps its
running state in the state store under a checkpoint folder, and writes each
micro-batch's changed rows to a stored table, keyed by batch id so that a
batch replayed after a restart overwrites its own output.  The current
result is the latest row per key.
"""
