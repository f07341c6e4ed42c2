"""Models trained on historical inspections. Feature engineering, training and scoring all run on Spark."""
