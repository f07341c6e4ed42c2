"""Apache Spark pipelines that turn raw food-inspection CSV feeds into validated star schemas."""

__version__ = "0.1.0"
