"""Models trained on timesheet data: rejection risk, shift length, workload and work patterns."""
