"""End-to-end jobs that read input paths and write models, reports and prediction files."""
