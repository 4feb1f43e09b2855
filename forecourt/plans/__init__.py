"""Batch jobs that apply the operators to vehicle listings and write the results to a warehouse."""
