"""Structured Streaming jobs: order ingestion, order status and dispatch.

Each has a batch form in :mod:`mealpath.plans` that gives the same rows.
"""
