"""Batch jobs that move transactions from the raw zone into the cleaned and scored stores."""
