"""Storage layer: Parquet tables, scratch space, exports and the run lock.

All paths go through the Hadoop FileSystem API, so they may be local or on shared storage.
"""
