"""Run a corpus job on a data directory and write its result: ``python -m itemlens.llm JOB DATA_DIR RESULT``."""

import argparse
import inspect
from collections.abc import Sequence

from itemlens.llm import jobs
from itemlens.session import get_session
from itemlens.sources.tables import Table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the requested job."""
    jobs_by_name = {
        name: function
        for name, function in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        "python -m itemlens.llm",
        description="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument("data_dir", help="a folder of Parquet tables")
    parser.add_argument("result", help="a folder to store the result in")
    args = parser.parse_args(argv)
    spark = get_session()
    Table(spark, args.result).replace(jobs_by_name[args.job](spark, args.data_dir))


if __name__ == "__main__":
    main()
