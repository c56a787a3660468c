"""Composed jobs: the grading plan and the per-query entry points."""
