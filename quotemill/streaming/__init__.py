"""Structured Streaming jobs.

Each ``start_*`` function returns the running query. With ``poll_seconds`` it runs until stopped; otherwise it
processes the available data and terminates. Checkpoints are kept in the target store, so a restarted job resumes
where it left off. No watermarks are used, so corrections are accepted however late they arrive.
"""
