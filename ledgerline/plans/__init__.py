"""The jobs: reports, audits, feed validation and table maintenance."""
