"""Whole jobs: operators bound to table folders, builds and scheduled refreshes."""
