"""Profiling operators: table health, column profile, ranks, reports."""
