"""Metrics and models for monitoring jobs and endpoints."""
