"""End-to-end jobs: build and store the marts, check them, and serve the pages."""
