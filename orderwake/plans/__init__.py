"""Idempotent batch jobs that wire sources and operators together."""
