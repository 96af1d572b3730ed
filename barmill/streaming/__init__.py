"""Structured Streaming jobs. Each run processes all available data, checkpoints its progress and stops."""
