"""Command-line interface. Run ``python -m shiftpay``, or pass this package's ``__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from shiftpay.jobs.history import VERSIONS, TimesheetHistory
from shiftpay.jobs.payroll import UnreadableInput, run_payroll
from shiftpay.plans.catalog import all_queries
from shiftpay.policy import AMOUNT_TERMS, MODES, STANDARD_POLICY, TERMS, PayPolicy
from shiftpay.session import build_session
from shiftpay.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shiftpay").setLevel(logging.INFO)
    arguments.run(arguments, parser)


def _run_report(arguments: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    try:
        policy = PayPolicy(
            **{name: vars(arguments)[name] for name in (*TERMS, "mode", "timezone")}
        )
    except ValueError as error:
        parser.error(str(error))
    try:
        run_payroll(
            build_session(),
            arguments.source,
            arguments.report,
            policy,
            rejects_dir=arguments.rejects,
            strict=arguments.strict,
        )
    except (UnreadableInput, AnalysisException, OSError) as error:
        parser.exit(1, f"nothing was published: {error}\n")


def _run_query(arguments: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    query = all_queries()[arguments.name]
    options = {"output_dir": arguments.tables} if arguments.tables else {}
    if options and "output_dir" not in inspect.signature(query).parameters:
        parser.error(f"{arguments.name} keeps no tables")
    _write_or_show(
        query(build_session(), arguments.data_dir, **options), arguments.save
    )


def _run_restore(
    arguments: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    store = Store(build_session(), arguments.history)
    if not store.has(VERSIONS):
        parser.error(f"there is no history in {arguments.history}")
    _write_or_show(
        TimesheetHistory(store).as_known_at(arguments.moment), arguments.save
    )


def _write_or_show(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=40)


def _list_queries(
    arguments: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    for name, query in all_queries().items():
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shiftpay", description="Timesheets to payroll on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    report_parser = subparsers.add_parser(
        "report", help="pay timesheet CSV files and write one CSV report"
    )
    report_parser.set_defaults(run=_run_report)
    report_parser.add_argument(
        "source", help="a CSV file, a folder of them or a pattern"
    )
    report_parser.add_argument(
        "report", help="the report file; an earlier one is replaced"
    )
    report_parser.add_argument(
        "--rejects", metavar="DIR", help="where to set aside what is unreadable"
    )
    report_parser.add_argument(
        "--strict", action="store_true", help="fail if anything is unreadable"
    )
    policy_group = report_parser.add_argument_group("pay policy")
    policy_group.add_argument("--mode", choices=MODES, default=STANDARD_POLICY.mode)
    policy_group.add_argument(
        "--timezone", default=STANDARD_POLICY.timezone, help="default: %(default)s"
    )
    for term in TERMS:
        policy_group.add_argument(
            f"--{term.replace('_', '-')}",
            type=str if term in AMOUNT_TERMS else int,
            default=getattr(STANDARD_POLICY, term),
            metavar="N",
            help="default: %(default)s",
        )

    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of Parquet tables"
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--save", metavar="DIR", help="write the result here instead of showing it"
    )
    query_parser.add_argument(
        "--tables", metavar="DIR", help="where the query keeps its own tables"
    )

    restore_parser = subparsers.add_parser(
        "restore", help="the timesheet as it was known at some moment"
    )
    restore_parser.set_defaults(run=_run_restore)
    restore_parser.add_argument(
        "history", help="where the timesheet_history query keeps its tables"
    )
    restore_parser.add_argument(
        "moment", type=datetime.fromisoformat, help="such as 2024-02-05T12:00"
    )
    restore_parser.add_argument(
        "--save", metavar="DIR", help="write the result here instead of showing it"
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser
