"""Incremental jobs built on Structured Streaming.

- :mod:`.trust_files`     landed film files -> trusted table and quarantine, exactly once
- :mod:`.snapshot_stream` landed film files -> versioned latest-snapshot tables
"""
