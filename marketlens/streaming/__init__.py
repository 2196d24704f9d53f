"""The platform's jobs as Structured Streaming queries.

Queue consumers use ``foreachBatch``: every micro-batch merges deliveries
of a message id, skips ids already handled (so a replayed batch after a
restart changes nothing), and appends to the same keyed stores as the
batch jobs.  Bars use a watermarked event-time window aggregation with an
append-mode file sink.  Progress lives in a checkpoint folder under the
shared storage root.
"""
