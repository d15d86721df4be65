"""Composed jobs: the report, its variants, and analyses built on the same stages."""
