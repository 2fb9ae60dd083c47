"""Structured Streaming jobs that incrementally update tables as extract files arrive.

Late data is never dropped, so no watermarks are used. Results are independent of batch size, arrival order and
restarts.
"""
