"""Structured Streaming jobs over landed event exports: incremental ingestion
and live indicators. Every job keeps its progress in a checkpoint folder, so a
stopped run resumes where it left off without double counting."""
