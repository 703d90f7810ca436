"""Readers for graph inputs and writers for graph outputs."""
