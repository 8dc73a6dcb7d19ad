"""Structured Streaming jobs. Each takes an output folder, which also holds its checkpoint.

``start`` returns the running query, resuming from that folder's checkpoint if one exists.

The feeds can deliver arbitrarily late or duplicate rows, so no job sets a watermark, which would drop late data.
"""
