"""Structured Streaming versions of the jobs.

No stream uses a watermark, because offline point-of-sale terminals submit requests days late and
none may be dropped. Each micro-batch is one warehouse step, so it is applied exactly once even if
Spark replays it after a restart.
"""
