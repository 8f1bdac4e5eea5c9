"""End-to-end jobs: discover files, update tables, archive the files and log each run."""
