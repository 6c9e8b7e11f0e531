"""CLI entry point: ``python -m tillhouse.llm NAME ...`` runs ``tillhouse.llm.commands`` jobs."""

import argparse

from tillhouse import cli
from tillhouse.llm import commands
from tillhouse.plans.registry import get_public_functions


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per corpus job."""
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Prepare a text corpus."
    )
    cli.add_commands(parser, get_public_functions(commands))
    return parser


if __name__ == "__main__":
    cli.execute(build_parser().parse_args())
