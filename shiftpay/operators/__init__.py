"""DataFrame transforms for the timesheet-to-pay-report pipeline, and algorithms used by the audits."""
