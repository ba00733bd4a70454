"""End-to-end jobs: pipeline runners and the jobs built on them."""
