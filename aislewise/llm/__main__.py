"""Run a corpus query on a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from aislewise.llm import queries
from aislewise.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="python -m aislewise.llm", description=__doc__
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="the folder of corpus tables")
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the result"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    arguments = parser.parse_args(argv)
    result = queries_by_name[arguments.name](
        build_session(arguments.master), arguments.data
    )
    result.write.parquet(arguments.output)


if __name__ == "__main__":
    main()
