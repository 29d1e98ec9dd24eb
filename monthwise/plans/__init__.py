"""The eight models, and the jobs that build, publish, refresh and snapshot them."""
