"""Structured Streaming jobs: each keeps its progress in a checkpoint and
writes its results so that re-running a micro-batch changes nothing."""
