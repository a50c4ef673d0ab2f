"""Structured Streaming jobs that update tables incrementally as deliveries arrive.

Agency data can arrive years late, so these streams use no watermarks: the final tables do not
depend on row order or micro-batch boundaries. A job restarted with the same project area resumes
from its checkpoint.
"""
