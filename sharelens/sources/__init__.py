"""Readers and writers for the job's inputs and outputs."""
