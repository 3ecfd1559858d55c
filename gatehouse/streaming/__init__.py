"""Structured Streaming jobs that process the gateway's log files as they arrive.

Each job takes ``(spark, input_dir, output_dir)`` and stores its tables and checkpoints in
``output_dir``. By default it processes all available input, stops, and returns its main table.
Rerunning it with the same directories resumes from the checkpoint, without data loss or duplicates.
"""
