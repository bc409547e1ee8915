"""The post feed: decoding, sliding-window counts, leaderboards and result stores.

Every transformation here accepts a batch or a streaming DataFrame, so the same
function serves the live monitor and a backfill over stored messages.
"""
