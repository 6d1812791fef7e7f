"""Structured Streaming jobs: log routing, slot counts, per-slot dedup and live cart state.

Each job shares its parsing and rules with the batch form, keeps its progress
in a checkpoint folder (so a stopped stream resumes where it left off) and
writes each micro-batch idempotently.
"""
