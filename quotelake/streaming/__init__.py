"""Continuous versions of the loads, with Structured Streaming.

Each job reads landed files as a stream, keeps its state in the query's
checkpoint, and writes every micro-batch into a folder named by the batch id.
A replayed batch overwrites its own folder, so restarts neither lose nor repeat
rows; readers combine the batch folders into the current table.
"""
