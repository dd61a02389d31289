"""Data sources: stored tables, landing directories, and forecast and station documents."""
