"""CLI for corpus jobs: ``python -m gatehouse.llm <command> --input … --output …``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gatehouse.llm import queries
from gatehouse.llm.fixity import audit_folders, audit_replicas, read_replicas
from gatehouse.session import build_session

COMMANDS = (
    queries.page_main_texts,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.repeated_passage_removals,
    queries.benchmark_contamination,
    queries.pseudonymised_documents,
    queries.source_mix,
    queries.repaired_conversations,
    queries.repaired_turns,
    queries.token_ids,
    queries.token_round_trips,
    queries.whitened_vectors,
    queries.whitened_embeddings,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``, plus one for auditing archives."""
    parser = argparse.ArgumentParser(
        prog="gatehouse.llm", description="Run a job on corpus tables or archives."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for function in COMMANDS:
        subparser = subparsers.add_parser(
            function.__name__, help=inspect.getdoc(function).replace("%", "%%")
        )
        subparser.add_argument("--input", required=True, help="the folder to read from")
        parameters = inspect.signature(function).parameters
        if "tokenizer" in parameters:
            subparser.add_argument(
                "--tokenizer",
                metavar="FILE",
                help=".json or .tiktoken; default: from TOKENIZER_DIR",
            )
        if "components" in parameters:
            subparser.add_argument(
                "--components", type=int, default=parameters["components"].default
            )
        if "model_dir" in parameters:
            subparser.add_argument(
                "--model-dir",
                metavar="FOLDER",
                help="where the first fit is kept for later runs",
            )
        subparser.set_defaults(function=function)
    audit_parser = subparsers.add_parser(
        audit_archives.__name__, help=inspect.getdoc(audit_archives)
    )
    audit_parser.add_argument(
        "--replica",
        dest="input",
        required=True,
        action="append",
        nargs=2,
        metavar=("NAME", "FOLDER"),
    )
    audit_parser.add_argument(
        "--split-mb",
        type=int,
        help="share large files among tasks, in splits of this size",
    )
    audit_parser.set_defaults(function=audit_archives)
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--output",
            required=True,
            help="the table to write, which must not exist yet",
        )
    return parser


def audit_archives(
    spark: SparkSession, replicas: Sequence[Sequence[str]], split_mb: int | None = None
) -> DataFrame:
    """Find records that differ between replicas of a directory of WARC files."""
    replica_dirs = dict(replicas)
    if len(replica_dirs) < len(replicas):
        raise ValueError("Each replica needs a name of its own.")
    if split_mb is not None:
        return audit_folders(spark, replica_dirs, split_mb << 20)
    return audit_replicas(read_replicas(spark, replica_dirs), list(replica_dirs))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified in ``argv`` and write its result to a new Parquet table."""
    options = vars(build_parser().parse_args(argv))
    command, function, source, output = (
        options.pop(name) for name in ("command", "function", "input", "output")
    )
    function(build_session(f"gatehouse {command}"), source, **options).write.parquet(
        output
    )


if __name__ == "__main__":
    main()
