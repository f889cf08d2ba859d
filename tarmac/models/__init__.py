"""Feature encoding, and training, persistence and scoring of binary classifiers."""
