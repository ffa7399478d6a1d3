"""Structured Streaming jobs that keep the weekly metrics current as events arrive.

Views and booking status rows are read as unbounded file streams. No
watermark is used: a row is never dropped for arriving late, however late.
Re-delivered copies are removed by the ids stored for their weeks (views) or by
a newer-wins merge (bookings). Every sink is written from ``foreachBatch`` into
folders of the batch's own, so a micro-batch that is run again after a failure
replaces only what it wrote itself, and the stream's checkpoint gives
resumption without loss.
"""

from panelscope.streaming.sources import read_stream

__all__ = ["read_stream"]
