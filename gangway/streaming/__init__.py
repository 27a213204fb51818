"""Structured Streaming jobs that update tables incrementally as data arrives.

Each job stores its checkpoint and output tables in one folder. When restarted on that folder, it resumes without losing
or duplicating rows. No job sets a watermark, because corrections and duplicates must be handled however late they are.
"""
