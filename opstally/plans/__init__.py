"""End-to-end batch jobs that read the inputs, run the operators and write the results.

Every job is safe to rerun after an interruption.
"""
