"""Streaming jobs that incrementally update stored tables.

No job uses a watermark: attendance marks and decisions can arrive weeks late and must not be
dropped.
"""
