"""Structured Streaming jobs that process files as they arrive.

Every job checkpoints its progress and every sink is idempotent, so a job can be stopped or lose executors at any time.
A job either processes the available files and exits or, given a trigger interval, keeps polling for new files.
"""
