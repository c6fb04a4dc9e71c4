"""Load pipelines from landed files to bronze, and from bronze to the silver star schema."""
