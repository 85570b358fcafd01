"""Restartable Structured Streaming jobs.

Each job reads a folder of files as a stream, keeps its progress (and any de-duplication
state) in a checkpoint folder, and writes every micro-batch to its own output folder,
replacing that folder if the batch is replayed after a failure. A stopped job restarted
with the same checkpoint resumes where it stopped, with no loss and no repeats.
"""
