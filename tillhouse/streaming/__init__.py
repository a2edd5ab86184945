"""Structured Streaming jobs that keep tables up to date as feed data arrives.

Each job takes streaming DataFrames and stores its tables and checkpoint in one folder, so
restarting it with the same folder resumes from the checkpoint.
"""
