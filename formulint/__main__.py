"""Run a query or job from the command line: ``python -m formulint NAME DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from formulint.commands import COMMANDS, INTERACTIVE_PROMPTS
from formulint.session import build_session
from formulint.sources.csv_files import write_csv

# Command-specific options, in addition to the data directory.
_OPTIONS = {
    "out_dir": {
        "required": True,
        "help": "folder of the job's outputs and stored tables",
    },
    "page_limit": {"type": int, "help": "last page of each feed that is read"},
    "product_id": {"required": True, "help": "id of the product, in any case"},
    "catalog": {"choices": ("a", "b"), "help": "catalog to search (default: a)"},
    "product_type": {"help": "keep products of this type"},
    "brand": {"help": "keep products whose brand contains this text"},
    "limit": {"type": int, "help": "products per page (default: 50)"},
    "offset": {"type": int, "help": "products to skip (default: 0)"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query or job, using its docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="formulint",
        description="Screen product catalogs for restricted ingredients.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in (COMMANDS | INTERACTIVE_PROMPTS).items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="folder of the input tables")
        if name in COMMANDS:
            command.add_argument("--csv", help="save the result in this new folder")
            command.add_argument(
                "--show", type=int, default=20, help="rows to print (default: 20)"
            )
        for option in inspect.signature(function).parameters:
            if option in _OPTIONS:
                flag = f"--{option.replace('_', '-')}"
                command.add_argument(
                    flag, default=argparse.SUPPRESS, **_OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command and print or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formulint").setLevel(logging.INFO)

    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    result = (COMMANDS | INTERACTIVE_PROMPTS)[args.command](
        build_session(), args.data_dir, **options
    )
    if args.command in INTERACTIVE_PROMPTS:
        print(result)
    elif args.csv:
        write_csv(result, args.csv, mode="errorifexists")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
