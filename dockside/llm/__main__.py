"""Run one text job over an input folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from dockside.llm.jobs import JOBS
from dockside.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m dockside.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--input", required=True, help="folder of input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    arguments = parser.parse_args(argv)
    JOBS[arguments.job](
        build_session(f"dockside {arguments.job}"), arguments.input
    ).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
