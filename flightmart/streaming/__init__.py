"""Structured Streaming jobs that incrementally update stored tables as files and deliveries arrive.

None of them uses a watermark, because a flight record can arrive years late and must still be processed.
"""
