"""Streaming jobs that update stored tables as price deliveries and scores arrive.

Corrections can arrive months late and must not be dropped, so there is no watermark and the
streaming state store would grow unbounded. State is kept in stored tables instead. Each
micro-batch is pre-aggregated, which also reduces skew from hot tickers, and then merged
idempotently, so a restart neither loses nor duplicates rows.
"""
