"""Tables updated incrementally with Structured Streaming.

Trips can arrive months late, so no watermarks are used and late data is never dropped. Every table
has exactly-once semantics: a restart neither loses nor double-counts records.
"""
