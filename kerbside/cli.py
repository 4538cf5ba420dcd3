"""Command-line interface. Each job is a subcommand, and each job parameter is an option of the same name.

Options inherit their parameter's default, except `--now`, which defaults to the current time.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from kerbside.clock import parse_time, utc_now
from kerbside.functions.orders import ServiceLevels
from kerbside.jobs import JOBS
from kerbside.plans.models.duration import Credibility
from kerbside.session import build_session
from kerbside.sinks.search_index import HttpTransport


def _transport(text: str) -> HttpTransport:
    url, _, headers = text.partition(" ")
    return HttpTransport(url, json.loads(headers or "{}"))


# Maps each parameter type to its metavar and parser function.
_ARG_PARSERS: dict[Any, tuple[str, Callable[[str], Any]]] = {
    str: ("TEXT", str),
    int: ("N", int),
    float: ("X", float),
    date: ("YYYY-MM-DD", date.fromisoformat),
    datetime: (
        "TIME|now",
        lambda text: utc_now() if text == "now" else parse_time(text),
    ),
    timedelta: ("SECONDS", lambda text: timedelta(seconds=float(text))),
    Mapping: ("JSON", json.loads),
    ServiceLevels: (
        "PICKUP,DELIVERY",
        lambda text: ServiceLevels(*map(int, text.split(","))),
    ),
    Credibility: (
        "KM,MINUTES,OUTLET_MINUTES",
        lambda text: Credibility(*map(float, text.split(","))),
    ),
    Callable: ("URL|'URL HEADERS_JSON'", _transport),
}


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run one job, and write its result as Parquet or show its first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    local_cores = options.pop("local_cores")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    result_df = job(build_session(job.__name__, local_cores), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside",
        description="Run one job on Spark. @FILE reads arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_argparse_kwargs(parameter, type_hints[parameter.name]),
            )
        subparser.add_argument(
            "--output-dir", metavar="TEXT", help="a new folder for the result"
        )
        subparser.add_argument(
            "--local-cores",
            metavar="N",
            type=int,
            help="run on this machine, with that many cores",
        )
    return parser


def _argparse_kwargs(parameter: inspect.Parameter, value_type: Any) -> dict[str, Any]:
    """Build the `add_argument` kwargs for a job parameter. Nullable parameters also accept 'none'."""
    if value_type is bool:
        return {"action": "store_true"}
    is_nullable = isinstance(value_type, UnionType)
    if is_nullable:
        (value_type,) = set(get_args(value_type)) - {NoneType}
    is_sequence = get_origin(value_type) is Sequence
    metavar, parse = _ARG_PARSERS[
        get_args(value_type)[0] if is_sequence else get_origin(value_type) or value_type
    ]

    def value(text: str) -> Any:
        return None if is_nullable and text == "none" else parse(text)

    kwargs = {"type": value, "metavar": metavar, "nargs": "*" if is_sequence else None}
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    default = "now" if parameter.name == "now" else parameter.default
    return kwargs | {"default": default, "help": "default: %(default)s"}
