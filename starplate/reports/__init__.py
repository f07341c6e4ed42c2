"""Reports for inspection planning and oversight."""
