"""Plans: operators composed into the pipeline's jobs."""
