"""Run a predefined corpus query and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser

from marginpost.llm import queries
from marginpost.session import build_session

_QUERIES = (
    queries.quality_grades,
    queries.toxicity_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.piece_ids,
    queries.packed_pieces,
    queries.document_shards,
    queries.archived_pages,
)


def main(argv: list[str] | None = None) -> None:
    """Run the CLI."""
    parser = ArgumentParser(prog="marginpost.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        command = subparsers.add_parser(query.__name__, help=query.__doc__)
        command.add_argument("--data", required=True, help="the folder of input tables")
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        command.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    arguments.query(build_session(), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
