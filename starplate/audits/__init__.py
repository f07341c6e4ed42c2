"""Data quality audits for landing files, bronze rows and star schemas."""
