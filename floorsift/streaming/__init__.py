"""Structured Streaming jobs.

Each job is a small object that manages one output folder. ``start`` takes a streaming DataFrame and
returns the running query, which checkpoints to that folder; ``read`` returns the stored output.
No job uses a watermark, because files can arrive months late and must still be processed.
"""
