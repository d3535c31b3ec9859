"""Row-wise building blocks: column expressions, and the array helpers that run inside tasks."""
