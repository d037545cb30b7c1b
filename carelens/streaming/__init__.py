"""Incremental and streaming ingestion of claim lines and drug events.

Every job here keeps its progress durably (a Structured Streaming checkpoint
or a commit log), so a stopped job resumes where it left off and no input is
counted twice.
"""
