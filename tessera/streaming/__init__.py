"""Incremental versions of hospital and run-log reports on Structured Streaming.

Each job reads Parquet files as they arrive in a source folder, keeps its
progress in a checkpoint folder so a stopped job resumes without losing or
double counting rows, and writes its current result to a sink folder that every
micro-batch replaces (so a replayed batch writes the same result again).
"""
