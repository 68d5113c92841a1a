"""Fitted models for accounts, symbols and ticks. Models are DataFrames, so they can be persisted in a store."""
