"""Structured Streaming jobs: continuous ingest, search and counting.

Every job reads files as they land in a folder, with an explicit schema,
and keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off.  Outputs written per micro-batch go to a partition named
by the batch id and replace it when the batch is run again after a failure;
nothing is appended twice.  ``run_available`` processes what has landed and
stops, which suits scheduled runs and tests; ``start`` keeps a job running.
"""
