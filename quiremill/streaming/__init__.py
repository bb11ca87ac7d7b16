"""Long-running Structured Streaming jobs. Each resumes from its checkpoint in the workspace.

None uses a watermark, because late or duplicate rows must be handled correctly no matter how late they arrive.
State therefore grows with the number of distinct keys, and is stored on disk in RocksDB.
"""
