"""Load jobs: individual steps and end-to-end pipelines from an input folder to published views."""
