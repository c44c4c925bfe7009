"""Composed jobs: curation, reports, the whole refresh."""
