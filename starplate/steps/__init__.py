"""Individual steps of both pipelines, for debugging where a row was modified, dropped or duplicated."""
