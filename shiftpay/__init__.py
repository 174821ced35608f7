"""Compute payroll from timesheets with Spark."""

from shiftpay.jobs.payroll import PayRun, UnreadableInput, payroll, run_payroll
from shiftpay.operators.shifts import read_shifts
from shiftpay.policy import PayPolicy
from shiftpay.sources.report_csv import read_report, write_report
from shiftpay.sources.timesheet_csv import read_timesheet

__all__ = [
    "PayPolicy",
    "PayRun",
    "UnreadableInput",
    "payroll",
    "read_report",
    "read_shifts",
    "read_timesheet",
    "run_payroll",
    "write_report",
]
