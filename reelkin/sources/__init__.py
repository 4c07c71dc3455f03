"""Readers and writers for input data, intermediate results and output tables."""
