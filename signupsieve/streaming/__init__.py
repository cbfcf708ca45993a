"""Structured Streaming jobs.

Each job processes the available source files and returns its output table. Rerunning it with the
same ``output_dir`` resumes from its checkpoint. Events can arrive weeks late and must not be
dropped, so no job sets a watermark. State is stored off-heap in RocksDB, with keys granular enough
that no single entry grows.
"""
