"""Reports and analyses over raw, cleaned and scored transactions and the job logs."""
