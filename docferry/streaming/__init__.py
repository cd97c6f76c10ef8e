"""Structured Streaming versions of the batch jobs.

Each job takes a streaming DataFrame and a checkpoint directory and returns the started query.
Without ``every``, it processes all available data and stops. Restarting with the same checkpoint
resumes where it left off.
"""
