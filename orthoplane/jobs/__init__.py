"""File-to-file batch jobs (see ``file_jobs``) and their command line (``python -m orthoplane.jobs``)."""
