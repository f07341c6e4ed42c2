"""Data sources and storage: feeds, landing directories and warehouse tables."""
