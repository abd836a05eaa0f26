"""Readers and writers for the stores, the archive, the coefficient file and the exports."""
