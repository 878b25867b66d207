"""Structured Streaming jobs that keep stored tables up to date as source files arrive.

None of them uses a watermark: data can arrive up to two months late, and the streams must count late rows just as the
batch jobs do. Each job produces the same table regardless of micro-batch boundaries, arrival order, replays and
restarts.
"""
