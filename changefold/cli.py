"""The command line: deliver input folders, compare deliveries, or run a job or a stream."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from changefold.plans import stored
from changefold.plans.compare import compare_deliveries
from changefold.plans.delivery import (
    continue_delivery,
    deliver_folder,
    get_published_reports_dir,
)
from changefold.plans.gate import DeliveryRefused, InputCheck, require_valid_inputs
from changefold.plans.handovers import deliver_handovers
from changefold.queries import (
    audits,
    diagnostics,
    estimates,
    handovers,
    history,
    loading,
    mirror,
    replay,
)
from changefold.session import build_session
from changefold.sources.folders import read_folders
from changefold.sources.store import Store
from changefold.sources.tables import read_table
from changefold.sources.workspace import keep
from changefold.spec import BatchPlan
from changefold.streaming.closing import close_batches
from changefold.streaming.jobs import STREAM_JOBS, start_job

_MAX_DIFFERENCES_SHOWN = 50


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``changefold.queries``, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            replay,
            history,
            diagnostics,
            estimates,
            mirror,
            handovers,
            audits,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _deliver(arguments: argparse.Namespace) -> int:
    print(deliver_folder(build_session(), arguments.input, arguments.output))
    return 0


def _continue(arguments: argparse.Namespace) -> int:
    print(
        continue_delivery(
            build_session(), arguments.output, arguments.batch, arguments.log
        )
    )
    return 0


def _deliver_many(arguments: argparse.Namespace) -> int:
    print(
        deliver_handovers(
            keep(read_folders(build_session(), arguments.input)), arguments.output
        )
    )
    return 0


def _current(arguments: argparse.Namespace) -> int:
    if reports_dir := get_published_reports_dir(build_session(), arguments.output):
        print(reports_dir)
    return int(reports_dir is None)


def _compare(arguments: argparse.Namespace) -> int:
    diff_df = keep(
        compare_deliveries(build_session(), arguments.expected, arguments.actual)
    )
    for row in diff_df.orderBy("report", "row_key").take(_MAX_DIFFERENCES_SHOWN):
        print(*filter(None, row))
    print(f"{(count := diff_df.count())} differences")
    return int(count > 0)


def _list(_: argparse.Namespace) -> int:
    for name, job in get_builtin_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(arguments: argparse.Namespace) -> int:
    job = get_builtin_jobs()[arguments.job]
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    options = {"output_dir": arguments.output} if job_writes_output else {}
    result_df = job(build_session(), arguments.data, **options)
    if arguments.output is None:
        result_df.show(truncate=40)
    elif not job_writes_output:
        result_df.write.parquet(arguments.output)
    if job is loading.delivery_gate:
        require_valid_inputs(
            [InputCheck(*row[:3], ("a rule",)) for row in result_df.collect()]
        )
    return 0


def _stream(arguments: argparse.Namespace) -> int:
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    store = Store(build_session(), arguments.store)
    start_job(
        arguments.job, arguments.data, arguments.landing, store, trigger
    ).awaitTermination()
    return 0


def _load_store_and_plan(arguments: argparse.Namespace) -> tuple[Store, BatchPlan]:
    """Return the store and the batch plan, up to and including ``--through`` if given."""
    spark = build_session()
    plan = BatchPlan.from_table(read_table(spark, arguments.data, "batch_plan"))
    num_batches = (
        plan.ids.index(arguments.through) + 1 if arguments.through else len(plan)
    )
    return Store(spark, arguments.store), plan[:num_batches]


def _close(arguments: argparse.Namespace) -> int:
    close_batches(*_load_store_and_plan(arguments))
    return 0


def _apply(arguments: argparse.Namespace) -> int:
    stored.replay_pending(*_load_store_and_plan(arguments))
    return 0


def _compact(arguments: argparse.Namespace) -> int:
    stored.compact_state(Store(build_session(), arguments.store))
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = argparse.ArgumentParser(prog="changefold", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    deliver_parser = subparsers.add_parser(
        "deliver", help="publish the six reports of an input folder"
    )
    deliver_parser.add_argument(
        "--input", required=True, help="folder with the contract and both CSVs"
    )
    deliver_parser.add_argument(
        "--output", required=True, help="folder in which deliveries are published"
    )
    deliver_parser.set_defaults(command=_deliver)

    continue_parser = subparsers.add_parser(
        "continue", help="add a batch to the current delivery and republish"
    )
    continue_parser.add_argument(
        "--output", required=True, help="folder in which deliveries are published"
    )
    continue_parser.add_argument("--batch", required=True, help="id of the new batch")
    continue_parser.add_argument(
        "--log", required=True, help="its change log: a CSV file or folder of parts"
    )
    continue_parser.set_defaults(command=_continue)

    deliver_many_parser = subparsers.add_parser(
        "deliver-many", help="publish every input folder that is accepted"
    )
    deliver_many_parser.add_argument(
        "--input", required=True, help="folder that holds the input folders"
    )
    deliver_many_parser.add_argument(
        "--output", required=True, help="folder in which deliveries are published"
    )
    deliver_many_parser.set_defaults(command=_deliver_many)

    current_parser = subparsers.add_parser(
        "current", help="print the folder of the current reports, if any"
    )
    current_parser.add_argument(
        "--output", required=True, help="folder in which deliveries are published"
    )
    current_parser.set_defaults(command=_current)

    compare_parser = subparsers.add_parser(
        "compare", help="list how two deliveries differ"
    )
    compare_parser.add_argument("expected", help="folder of the approved reports")
    compare_parser.add_argument(
        "actual", help="folder of the reports to hold against them"
    )
    compare_parser.set_defaults(command=_compare)

    subparsers.add_parser("list", help="describe the ready-made jobs").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job over a data folder"
    )
    run_parser.add_argument("job", choices=get_builtin_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of Parquet tables")
    run_parser.add_argument(
        "--output", help="where to write; without it, the first rows are shown"
    )
    run_parser.set_defaults(command=_run)

    stream_parser = subparsers.add_parser(
        "stream", help="keep a store current from a landing folder"
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--data", required=True, help="folder with plan, baseline or manifest"
    )
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--store", required=True, help="folder of the tables and saved progress"
    )
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    stream_parser.set_defaults(command=_stream)

    for name, command, help_text in (
        ("close", _close, "close the open batches of a stopped stream"),
        ("apply", _apply, "apply the loaded batches of a store that are not done yet"),
    ):
        batch_parser = subparsers.add_parser(name, help=help_text)
        batch_parser.add_argument(
            "--data", required=True, help="folder with the batch plan"
        )
        batch_parser.add_argument("--store", required=True, help="folder of the tables")
        batch_parser.add_argument(
            "--through", help="the last batch to take; without it, all"
        )
        batch_parser.set_defaults(command=command)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite a store's state as one row per key"
    )
    compact_parser.add_argument("--store", required=True, help="folder of the tables")
    compact_parser.set_defaults(command=_compact)

    arguments = parser.parse_args(argv)
    try:
        return arguments.command(arguments)
    except DeliveryRefused as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
