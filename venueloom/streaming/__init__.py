"""Structured Streaming jobs.

Each `build_*_writer` function takes streams and returns a writer that can be started with any
trigger. Each `stream_*` job runs a writer over the available data and returns its output table;
rerunning with the same `output_dir` resumes from the checkpoint. Late rows are never dropped, so
results do not depend on arrival order, batching or restarts.
"""
