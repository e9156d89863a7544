"""Structured Streaming jobs: cell state, review fill, turn assembly and request quotas.

Each job reads its input as a file stream with a declared schema, keeps its state in the
checkpoint, and writes every micro-batch to an append-only change log partitioned by batch
id.  Writing a batch replaces exactly that batch's folder, so a batch replayed after a
failure is written once; readers fold the log to the current table.
"""
