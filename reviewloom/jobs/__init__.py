"""Batch jobs that run one or more plans and write the results to a store."""
