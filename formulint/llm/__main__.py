"""Run a corpus query from the command line: ``python -m formulint.llm NAME DATA_DIR RESULT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from formulint.llm import queries
from formulint.session import build_session

QUERIES = (
    queries.main_texts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.personal_data,
    queries.redacted_documents,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.token_totals,
    queries.source_mix,
    queries.shard_assignment,
)

# Query-specific options, in addition to the data directory.
_OPTIONS = {
    "out_dir": "folder that keeps the token ledger from run to run",
    "tokenizer_dir": "folder of the vocabulary files (default: $TOKENIZER_DIR)",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, using its docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="formulint.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            query.__name__, help=summary, description=description
        )
        command.set_defaults(query=query)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument("result", help="new folder for the result, as Parquet")
        for option in inspect.signature(query).parameters:
            if option in _OPTIONS:
                command.add_argument(
                    f"--{option.replace('_', '-')}", help=_OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    args = build_parser().parse_args(argv)
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    args.query(build_session(), args.data_dir, **options).write.parquet(args.result)


if __name__ == "__main__":
    main()
