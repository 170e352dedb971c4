"""Structured Streaming versions of the continuous jobs.

Each job reads its source table as a file stream, processes micro-batches with
``foreachBatch`` and keeps its progress in a checkpoint, so it can stop and restart
anywhere. Outputs are keyed appends (a replayed batch adds nothing twice) and any
state carried between batches is a small table versioned by batch id.
"""
