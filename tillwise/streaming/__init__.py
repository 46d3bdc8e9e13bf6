"""Structured Streaming jobs that process files arriving in the source directories.

Each job processes all available data and returns the stored result. When rerun with the same
output directory, it resumes from its checkpoint and reads only new files.

No watermarks are used: retries and late rows can arrive at any time and must still be counted
exactly once. State therefore grows with history and is stored in RocksDB rather than on the heap.
"""
