"""Structured Streaming jobs for uploads, which may be late, out of order or duplicated.

Each job returns a `DataStreamWriter` that checkpoints to the output directory. The caller sets the trigger;
restarting with the same directory resumes from the checkpoint.
"""
