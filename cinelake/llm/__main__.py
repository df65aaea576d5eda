"""Run one corpus query on a directory of input tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from cinelake.llm import queries
from cinelake.llm.corpus import working_tables
from cinelake.session import job_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.secret_spans,
        queries.license_labels,
        queries.exact_copies,
        queries.near_copies,
        queries.repeated_chunks,
        queries.repeated_strings,
        queries.benchmark_leaks,
        queries.token_counts,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="cinelake.llm", description=__doc__)
    parser.add_argument("query", choices=_QUERIES)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = job_session(f"cinelake {args.query}")
    with working_tables(spark):
        _QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
