"""Command-line interface: ``python -m riskpanel JOB --data-dir DIR [--output-dir DIR] [options]``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskpanel.plans import (
    backtests,
    challengers,
    datasets,
    discovery,
    evaluation,
    features,
    folders,
    full_run,
    ingest,
    monitoring,
    quality,
    ranking,
    significance,
    snapshots,
    training,
    walk_forward,
)
from riskpanel.session import session_builder
from riskpanel.sources.workspace import prepare_job_folder
from riskpanel.streaming import bars, refresh, scores

_JOB_MODULES = (
    *(ingest, folders, discovery, quality, features, datasets, training, challengers),
    *(
        walk_forward,
        snapshots,
        full_run,
        ranking,
        evaluation,
        significance,
        monitoring,
        backtests,
    ),
    *(bars, scores, refresh),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}

log = logging.getLogger(__name__)


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Expose each keyword-only parameter of a job as a CLI option of the same name."""
    hints = typing.get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        option = f"--{name.replace('_', '-')}"
        option_type, *_ = typing.get_args(hints[name]) or [hints[name]]
        if option_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=dt.date.fromisoformat if option_type is dt.date else option_type,
                nargs="*" if isinstance(default, tuple) else None,
                default=default,
                help="default: %(default)s" if default else None,
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskpanel", description="Equity risk screening on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data-dir", default=".", help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output-dir", help="default: a new folder in shared storage"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and write its main output to ``result``. Return 0 on success, 1 on failure."""
    options = vars(_build_parser().parse_args(argv))
    name, data_dir, output_dir = (
        options.pop(key) for key in ("job", "data_dir", "output_dir")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        spark = session_builder(f"riskpanel {name}").getOrCreate()
        job_folder = prepare_job_folder(spark, name, output_dir)
        if "output_dir" in inspect.signature(JOBS[name]).parameters:
            options["output_dir"] = job_folder.path
        row_count = job_folder.store(
            "result", JOBS[name](spark, data_dir, **options)
        ).count()
    except Exception as error:
        log.debug("%s failed", name, exc_info=True)
        print(f"{name} failed: {error}", file=sys.stderr)
        return 1
    print(f"{name}: {row_count} rows in {job_folder.path_of('result')}")
    return 0
