"""Read-only views, finance reports, dashboard datasets and student statements."""
