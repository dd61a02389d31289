"""The options of each command."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date, datetime, timedelta

import dockwise
from dockwise.cli import commands
from dockwise.config import DASHBOARD_CITY, DEFAULT_LIMITS
from dockwise.registry import QUERIES
from dockwise.sources.fetching import WEB_SCHEMES
from dockwise.streaming.catalog import STREAMS

_FILE_FORMATS_HELP = "Parquet, CSV or JSON Lines"


def build_parser() -> ArgumentParser:
    """Return a parser whose result names its `command`."""
    parser = ArgumentParser(prog="dockwise", description=dockwise.__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting, which wins over the recommended one",
    )
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        summary = command.__doc__
        added = choices.add_parser(command.__name__, help=summary, description=summary)
        added.set_defaults(command=command)
        for add_group in groups:
            add_group(added)
        return added

    init = add(commands.init, _warehouse, _strict)
    init.add_argument("--history", help="a folder of Parquet tables to import")
    init.add_argument(
        "--keep-orphans", action="store_true", help="take unknown stations' readings"
    )

    fetch = add(commands.fetch, _landing)
    fetch.add_argument(
        "--forecast-url", required=True, help="the forecast service's endpoint"
    )
    fetch.add_argument(
        "--feeds",
        required=True,
        help=f"source, network, city and url as {_FILE_FORMATS_HELP}",
    )
    fetch.add_argument(
        "--schemes", nargs="+", default=WEB_SCHEMES, help="default http and https"
    )

    load = add(commands.load, _warehouse, _landing, _gates, _strict, _batches)
    load.add_argument(
        "--new", action="store_true", help="skip files that an earlier --new took"
    )
    add(commands.stream, _warehouse, _landing, _gates, _strict, _trigger, _batches)

    merge = add(commands.merge, _warehouse, _gates, _strict)
    merge.add_argument("--weather-records", help=_FILE_FORMATS_HELP)
    merge.add_argument("--station-records", help=_FILE_FORMATS_HELP)

    watch = add(commands.watch, _warehouse, _trigger, _batches)
    watch.add_argument("table", choices=STREAMS)
    watch.add_argument(
        "--input", required=True, help="the folder where readings or records arrive"
    )

    replay = add(commands.replay, _warehouse, _gates)
    replay.add_argument(
        "--archive", required=True, help="the warehouse or folder that holds it"
    )

    marts = add(commands.marts, _warehouse)
    marts.add_argument(
        "--incremental", action="store_true", help="redo only the changed days"
    )

    add(commands.dashboard, _warehouse).add_argument("--city", default=DASHBOARD_CITY)
    add(commands.compact, _warehouse)
    add(commands.sql, _warehouse, _output).add_argument("statement")

    predict = add(commands.predict, _warehouse, _output)
    predict.add_argument(
        "--model", required=True, help="the folder that it was saved in"
    )

    add(commands.query, _named_queries)
    return parser


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")


def _landing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--weather-landing", required=True, help="the folder of landed forecasts"
    )
    parser.add_argument(
        "--station-landing", required=True, help="the folder of landed polls"
    )
    parser.add_argument(
        "--cities", help=f"a list in place of the default one, as {_FILE_FORMATS_HELP}"
    )


def _gates(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="ISO-8601; default now"
    )
    parser.add_argument("--min-stations", type=int, default=DEFAULT_LIMITS.min_stations)
    parser.add_argument(
        "--max-staleness-minutes",
        type=float,
        default=DEFAULT_LIMITS.max_staleness_minutes,
        help="0, the default, turns this gate off",
    )


def _strict(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )


def _trigger(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", type=_seconds, help="keep running; look every so many seconds"
    )


def _batches(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-files", type=int, help="the most new files to take in one batch"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result; else see a preview"
    )


def _named_queries(parser: ArgumentParser) -> None:
    """Give each query a sub-command, with an option for each of its keyword parameters."""
    converters = {int: int, float: float, datetime: datetime.fromisoformat}
    names = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in QUERIES.items():
        summary = query.__doc__.splitlines()[0]
        added = names.add_parser(name, help=summary, description=query.__doc__)
        added.add_argument(
            "--data", required=True, help="a warehouse or a folder of tables"
        )
        added.add_argument(
            "--since", type=_day, help="the first day of history to read"
        )
        added.add_argument("--until", type=_day, help="the last day of history to read")
        _output(added)
        for option in commands.get_query_parameters(query):
            flag = "--" + option.name.replace("_", "-")
            if option.annotation is bool:
                added.add_argument(flag, action="store_true")
            else:
                kind = converters.get(option.annotation, str)
                default = option.default
                added.add_argument(
                    flag, type=kind, default=default, help=f"default {default}"
                )


def _day(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
