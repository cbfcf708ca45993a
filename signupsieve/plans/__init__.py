"""Batch jobs that publish their results.

Each job writes to a ``Store`` in ``output_dir`` and returns what it wrote. If ``output_dir`` is
omitted, the store uses the session's checkpoint directory and lasts until the application ends.
"""
