"""Replay warehouse jobs over archived feeds at historical timestamps to show what each run did or would do.

Every function reads the feeds in `folder` and writes to the warehouse at `root` (a new warehouse by default).
"""
