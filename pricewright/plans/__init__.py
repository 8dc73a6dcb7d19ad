"""Pipeline jobs that compose operators and models, and optionally publish their results to an output directory."""
