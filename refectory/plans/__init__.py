"""Multi-step jobs: month close, resume, rebill and log merge."""
