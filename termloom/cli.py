"""Command-line interface: ``python -m termloom JOB ...``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from termloom import queries
from termloom.functions.text import WORD_FILTER_PATTERNS
from termloom.operators.counts import STOP_WORD_THRESHOLD
from termloom.operators.passages import MIN_PASSAGE_WORDS
from termloom.plans.copied_text import run_copied_text
from termloom.plans.end_to_end import run_end_to_end
from termloom.plans.indexing import (
    run_frequency_index,
    run_inverted_index,
    run_publish_text,
)
from termloom.plans.input_list import run_index_inputs
from termloom.plans.reordering import run_reorder_documents
from termloom.plans.saved_files import (
    MalformedLinesError,
    run_number_index,
    run_rank_counts,
)
from termloom.plans.stop_words import run_stop_words
from termloom.plans.text_input import OutputInCorpusError, TextOptions
from termloom.plans.text_loading import run_load_text
from termloom.plans.verification import run_verify_index
from termloom.session import build_session
from termloom.sources.results import replace_table

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. Parsed options are passed to the job as keyword arguments."""
    args = vars(_build_parser().parse_args(argv))
    job, master = args.pop("job"), args.pop("master")
    if "mode" in args:
        args["options"] = TextOptions(
            *(args.pop(field.name) for field in fields(TextOptions))
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("termloom").setLevel(logging.INFO)
    try:
        job(SparkSession.getActiveSession() or build_session(master), **args)
    except (OSError, MalformedLinesError, OutputInCorpusError) as error:
        log.error("%s", error)
        return 1
    return 0


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`termloom.queries` that take ``spark`` and ``data_dir``, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                registry[name] = function
    return registry


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a built-in query on a directory of tables.

    The result is written to ``result`` under the ``output`` directory, and any side outputs to ``stored``.
    """
    query = find_queries()[name]
    output_kwargs = (
        {"output": f"{output}/stored"}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    replace_table(query(spark, data_dir, **output_kwargs), f"{output}/result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termloom", description="Text indexing jobs for Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as 'local[*]'; leave out under spark-submit",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name,
            parents=parents,
            help=description.splitlines()[0],
            description=description,
        )
        command.formatter_class = argparse.RawDescriptionHelpFormatter
        command.set_defaults(job=job)
        return command

    path_args = _make_parent_parser(
        "inputs", nargs="+", metavar="INPUT", help="a text file, or a folder of them"
    )
    path_args.add_argument(
        "output", metavar="OUTPUT", help="the folder for the results"
    )
    path_args.add_argument(
        "--stop-list", required=True, metavar="PATH", help="the stop-word list"
    )
    path_args.add_argument(
        "--recursive", action="store_true", help="read the subfolders of the inputs too"
    )
    text_args = argparse.ArgumentParser(add_help=False, parents=[path_args])
    text_args.add_argument(
        "--skip",
        dest="skip_file",
        metavar="FILE",
        help="words to leave out, one per line",
    )
    text_args.add_argument(
        "--case-sensitive",
        action="store_true",
        help="keep spellings that differ in case apart",
    )
    text_args.add_argument(
        "--tokenizer",
        dest="mode",
        choices=WORD_FILTER_PATTERNS,
        default="ascii",
        help="what makes a word",
    )
    text_args.add_argument(
        "--unspaced",
        action="store_true",
        help="also learn the words of scripts without spaces",
    )
    totals_arg = _make_parent_parser(
        "--totals",
        dest="report_totals",
        action="store_true",
        help="log and store what was processed",
    )
    text_output_arg = _make_parent_parser(
        "--text", action="store_true", help="write the indexes as text too"
    )
    threshold_arg = _make_parent_parser(
        "--threshold",
        type=int,
        default=STOP_WORD_THRESHOLD,
        help="the count that stop words exceed",
    )
    allow_missing_arg = _make_parent_parser(
        "--allow-missing-stop-list",
        action="store_true",
        help="index every word if there is no list",
    )
    strict_arg = _make_parent_parser(
        "--strict",
        action="store_true",
        help="fail on any malformed line, publishing nothing",
    )

    add_command("stop-words", run_stop_words, text_args, threshold_arg, totals_arg)

    copied_parser = add_command(
        "copied-text", run_copied_text, path_args, threshold_arg
    )
    copied_parser.add_argument(
        "--min-words",
        type=int,
        default=MIN_PASSAGE_WORDS,
        help="the length of the shortest passage",
    )
    copied_parser.add_argument(
        "--index",
        dest="with_index",
        action="store_true",
        help="also index what is not copied",
    )

    inverted_parser = add_command(
        "inverted-index",
        run_inverted_index,
        text_args,
        allow_missing_arg,
        totals_arg,
        text_output_arg,
    )
    inverted_parser.add_argument(
        "--sizes",
        required=True,
        metavar="PATH",
        help="the table of document sizes to replace",
    )

    add_command(
        "frequency-index", run_frequency_index, text_args, allow_missing_arg, totals_arg
    )

    add_command("index-inputs", run_index_inputs, text_args, allow_missing_arg)

    add_command(
        "index-all",
        run_end_to_end,
        text_args,
        threshold_arg,
        totals_arg,
        text_output_arg,
    )

    add_command("publish-text", run_publish_text, text_args, threshold_arg, totals_arg)

    verify_parser = add_command(
        "verify-index", run_verify_index, text_args, allow_missing_arg
    )
    verify_parser.add_argument(
        "--index",
        required=True,
        metavar="PATH",
        help="the stored frequency index to check",
    )

    rank_parser = add_command("rank-counts", run_rank_counts, threshold_arg, strict_arg)
    rank_parser.add_argument(
        "runs", metavar="RUNS", help="a folder with a subfolder of count files per run"
    )
    rank_parser.add_argument(
        "output", metavar="OUTPUT", help="the folder for the results"
    )
    rank_parser.add_argument(
        "--stop-lists",
        required=True,
        metavar="PATH",
        help="the runs' stop-word lists to replace",
    )

    number_parser = add_command("number-index", run_number_index, strict_arg)
    number_parser.add_argument(
        "output", metavar="OUTPUT", help="the folder for the results"
    )
    number_parser.add_argument(
        "--unnumbered",
        nargs="+",
        default=[],
        metavar="PATH",
        help="index files without ids",
    )
    number_parser.add_argument(
        "--numbered", nargs="+", default=[], metavar="PATH", help="index files with ids"
    )
    number_parser.add_argument(
        "--tables",
        nargs="+",
        default=[],
        metavar="PATH",
        help="indexes stored as Parquet",
    )
    number_parser.add_argument(
        "--frequencies",
        dest="with_tf",
        action="store_true",
        help="the files are frequency indexes",
    )

    load_parser = add_command("load-text", run_load_text)
    load_parser.add_argument(
        "index", metavar="INDEX", help="a text index: a file, or a folder of them"
    )
    load_parser.add_argument(
        "output", metavar="OUTPUT", help="the folder for the Parquet index"
    )
    load_parser.add_argument(
        "--frequencies",
        dest="with_tf",
        action="store_true",
        help="it is a frequency index",
    )
    load_parser.add_argument(
        "--numbered",
        dest="with_ids",
        action="store_true",
        help="its lines end in word ids",
    )

    reorder_parser = add_command("reorder-documents", run_reorder_documents)
    reorder_parser.add_argument(
        "index", metavar="INDEX", help="the folder of a gap-coded index"
    )
    reorder_parser.add_argument(
        "output", metavar="OUTPUT", help="the folder for the results"
    )

    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(find_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of Parquet tables"
    )
    query_parser.add_argument(
        "output", metavar="OUTPUT", help="the folder for the results"
    )
    return parser


def _make_parent_parser(name: str, **kwargs) -> argparse.ArgumentParser:
    """Create a parent parser with one initial argument, to be shared between subcommands."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser
