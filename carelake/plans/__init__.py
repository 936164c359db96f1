"""Composed jobs: the lineage of derived tables and one runnable job per query."""
