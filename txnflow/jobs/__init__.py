"""Command-line jobs: ``python -m txnflow.jobs.<name> --help``."""
