"""Table storage between jobs: shared scratch space and tables with atomic commits."""
